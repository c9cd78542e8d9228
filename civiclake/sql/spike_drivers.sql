WITH s AS (SELECT day AS spike FROM spikes WHERE is_spike),
k AS (SELECT spike, count(DISTINCT v.day) AS k FROM s JOIN kpi_volume_national_daily AS v ON v.day BETWEEN spike - 28 AND spike - 1 GROUP BY spike),
g AS (
  SELECT spike, k, pqrs_type, channel, department_name, grouping(pqrs_type, channel, department_name) AS open,
         coalesce(sum(tickets_count) FILTER (day = spike), 0) AS tickets, coalesce(sum(tickets_count) FILTER (day < spike), 0) / k AS expected
  FROM k JOIN kpi_volume_dept_daily ON day BETWEEN spike - 28 AND spike GROUP BY spike, k, CUBE (pqrs_type, channel, department_name)
), e AS (SELECT *, tickets - expected AS excess, max(tickets - expected) FILTER (open = 7) OVER (PARTITION BY spike) AS rise FROM g)
SELECT spike AS day, pqrs_type, channel, department_name, tickets, expected, excess / rise AS share
FROM e WHERE excess >= rise / 2
QUALIFY row_number() OVER (PARTITION BY spike ORDER BY expected, 3 - bit_count(open), pqrs_type NULLS FIRST, channel NULLS FIRST, department_name NULLS FIRST) = 1
