WITH t AS (
  SELECT g.department_name, g.city_name, sla_due_at, created_at, coalesce(closed_at, TIMESTAMPTZ '9999-01-01 00:00:00+00') AS closed_at
  FROM tickets JOIN ticket_geography g USING (ticket_id)
), c AS (
  SELECT department_name, city_name,
         count(*) FILTER (created_at <= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND closed_at > TIMESTAMPTZ '2026-03-01 00:00:00+00') AS open_now,
         count(*) FILTER (created_at <= TIMESTAMPTZ '2026-02-22 00:00:00+00' AND closed_at > TIMESTAMPTZ '2026-02-22 00:00:00+00') AS open_week_ago,
         count(*) FILTER (created_at <= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND closed_at > TIMESTAMPTZ '2026-03-01 00:00:00+00'
                          AND sla_due_at < TIMESTAMPTZ '2026-03-01 00:00:00+00') AS overdue,
         count(*) FILTER (created_at <= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND closed_at > TIMESTAMPTZ '2026-03-01 00:00:00+00'
                          AND sla_due_at >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND sla_due_at < TIMESTAMPTZ '2026-03-03 00:00:00+00') AS at_risk
  FROM t GROUP BY ALL
)
SELECT department_name, city_name, open_now, open_week_ago, open_now - open_week_ago AS change, overdue, at_risk,
       CASE WHEN open_now > 0 THEN round_even(100 * (overdue + at_risk) / open_now, 2) END AS risk_pct
FROM c WHERE open_now > 0 OR open_week_ago > 0
