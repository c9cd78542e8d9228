WITH s AS (SELECT ticket_id, max(ts) AS last_update FROM status_events WHERE ts <= TIMESTAMPTZ '2026-03-01 00:00:00+00' GROUP BY ticket_id),
t AS (
  SELECT ticket_id, clean(pqrs_type, 'P') AS pqrs_type, current_status, coalesce(last_update, created_at)::TIMESTAMP AS last_update, coalesce(elapsed_hours, 0) AS elapsed_hours,
         24 * CASE clean(pqrs_type, 'P') WHEN 'P' THEN 15 WHEN 'Q' THEN 10 WHEN 'R' THEN 8 WHEN 'S' THEN 20 ELSE 10 END AS target_hours
  FROM tickets LEFT JOIN s USING (ticket_id) LEFT JOIN clocks USING (ticket_id)
)
SELECT *, CASE WHEN elapsed_hours <= target_hours THEN 'IN_TIME' ELSE 'LATE' END AS sla_state FROM t
