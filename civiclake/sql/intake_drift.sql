WITH y AS (SELECT day, pqrs_type, sum(tickets_count) AS n FROM kpi_volume_national_daily GROUP BY ALL),
d AS (SELECT day, sum(n) AS tickets FROM y GROUP BY day),
r AS (
  SELECT a.day, a.tickets, list(b.tickets ORDER BY b.day DESC)[:8] AS recent
  FROM d AS a LEFT JOIN d AS b ON b.day < a.day AND b.tickets > 0 AND dayofweek(b.day) = dayofweek(a.day) GROUP BY ALL
), m AS (
  SELECT day, tickets, recent, CASE WHEN len(list_filter(recent, lambda x: x IS NOT NULL)) >= 4 THEN list_aggregate(recent, 'median') END AS expected FROM r
), v AS (
  SELECT day, tickets, expected, CASE WHEN expected IS NOT NULL THEN greatest(
    1.4826 * list_aggregate(list_transform(recent, lambda x: abs(x - expected)), 'median'), sqrt(expected)) END AS spread FROM m
), w AS (
  SELECT day, sum(n) OVER (PARTITION BY pqrs_type ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS week,
         coalesce(sum(n) OVER (PARTITION BY pqrs_type ORDER BY day ROWS BETWEEN 34 PRECEDING AND 7 PRECEDING), 0) AS earlier FROM y
), s AS (
  SELECT w.day, sum(week) AS n, round_even(sum(abs(week / nullif(t.weeks, 0) - earlier / nullif(t.earliers, 0))) / 2, 4) AS mix_shift
  FROM w JOIN (SELECT day, sum(week) AS weeks, sum(earlier) AS earliers FROM w GROUP BY day) AS t USING (day) GROUP BY w.day
)
SELECT day, tickets, expected, spread, coalesce(abs(tickets - expected) > 3 * spread, false) AS volume_alert, mix_shift,
       coalesce(mix_shift > 0.1 AND mix_shift > 2 / sqrt(n), false) AS mix_alert
FROM v JOIN s USING (day)
