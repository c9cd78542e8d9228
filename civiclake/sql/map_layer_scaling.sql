WITH p AS (SELECT department_name, tickets_count AS v FROM department_metrics WHERE lat IS NOT NULL AND lon IS NOT NULL),
i AS (SELECT *, (v - min(v) OVER ()) / coalesce(nullif(max(v) OVER () - min(v) OVER (), 0), 1) AS intensity FROM p)
SELECT department_name, intensity, 20000 + 70000 * intensity AS radius, trunc(250 - 20 * intensity) AS r, trunc(180 - 150 * intensity) AS g, trunc(60 - 40 * intensity) AS b, 180 AS alpha
FROM i
