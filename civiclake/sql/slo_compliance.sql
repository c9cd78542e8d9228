WITH c AS (
  SELECT closed_at::DATE AS day, clean(pqrs_type, 'P') AS pqrs_type, closed_at, radicated_at,
         CASE pqrs_type WHEN 'P' THEN 15 WHEN 'Q' THEN 10 WHEN 'R' THEN 8 WHEN 'S' THEN 20 ELSE 10 END - 2 AS n,
         range(radicated_at::DATE::TIMESTAMP + INTERVAL 1 DAY, radicated_at::DATE::TIMESTAMP + INTERVAL 40 DAY, INTERVAL 1 DAY) AS next_days
  FROM tickets WHERE closed_at IS NOT NULL
), d AS (
  SELECT *, list_filter(next_days, lambda x: isodow(x) < 6)[n] + (radicated_at - radicated_at::DATE::TIMESTAMPTZ) AS slo_due FROM c
)
SELECT day, pqrs_type, count(*) AS closed, round_even(100 * count(*) FILTER (closed_at::TIMESTAMP <= slo_due) / count(*), 2) AS within_slo_pct
FROM d GROUP BY day, pqrs_type
