WITH d AS (SELECT day, sum(tickets_count) AS tickets FROM kpi_volume_national_daily GROUP BY day),
b AS (SELECT *, avg(tickets) OVER w AS mean_28d, stddev_samp(tickets) OVER w AS std_28d, count(*) OVER w AS n FROM d
      WINDOW w AS (ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT day, tickets, CASE WHEN n >= 2 THEN mean_28d END AS mean_28d, CASE WHEN n >= 2 THEN std_28d END AS std_28d,
       CASE WHEN n >= 2 AND std_28d > 0 THEN (tickets - mean_28d) / std_28d END AS z,
       coalesce(n >= 2 AND std_28d > 0 AND (tickets - mean_28d) / std_28d > 3, false) AS is_spike
FROM b
