WITH t AS (
  SELECT ticket_id, radicated_at, sla_due_at, CASE pqrs_type WHEN 'P' THEN 15 WHEN 'Q' THEN 10 WHEN 'R' THEN 8 WHEN 'S' THEN 20 ELSE 10 END AS business_days,
         range(radicated_at::DATE::TIMESTAMP + INTERVAL 1 DAY, radicated_at::DATE::TIMESTAMP + INTERVAL 40 DAY, INTERVAL 1 DAY) AS next_days
  FROM tickets WHERE radicated_at IS NOT NULL
)
SELECT ticket_id, business_days,
       list_filter(next_days, lambda x: isodow(x) < 6)[business_days] + (radicated_at - radicated_at::DATE::TIMESTAMPTZ) = sla_due_at::TIMESTAMP AS matches
FROM t
