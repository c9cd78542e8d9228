WITH p AS (SELECT department_name, avg(latitude) AS lat, avg(longitude) AS lon FROM dim_geo WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL)
SELECT department_name, lat, lon, sum(tickets_count) AS tickets_count, sum(coalesce(backlog_count, 0)) AS backlog_count,
       sum(coalesce(overdue_count, 0)) AS overdue_count
FROM geo_daily_view JOIN p USING (department_name) GROUP BY ALL
