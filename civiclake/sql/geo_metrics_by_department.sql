SELECT department_name, avg(d.latitude) AS lat, avg(d.longitude) AS lon, sum(tickets_count) AS tickets_count,
       sum(coalesce(backlog_count, 0)) AS backlog_count, round(avg(coalesce(within_sla_pct, 0)), 2) AS within_sla_pct,
       sum(coalesce(overdue_count, 0)) AS overdue_count
FROM geo_daily_view g LEFT JOIN (SELECT dane_city_code, latitude, longitude FROM dim_geo) d USING (dane_city_code)
GROUP BY department_name
