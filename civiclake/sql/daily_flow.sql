WITH moves AS (
    SELECT CAST(created_at AS DATE) AS day, 1 AS a, 0 AS c FROM tickets WHERE created_at IS NOT NULL
    UNION ALL SELECT CAST(closed_at AS DATE), 0, 1 FROM tickets WHERE closed_at IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM moves),
counted AS (SELECT day, coalesce(sum(a), 0) AS arrivals, coalesce(sum(c), 0) AS closures FROM days LEFT JOIN moves USING (day) GROUP BY day)
SELECT day, arrivals, closures, arrivals - closures AS net, sum(arrivals - closures) OVER (ORDER BY day) AS open_end FROM counted
