WITH d AS (SELECT department_name, round(avg(within_sla_pct), 2) AS within_sla_pct FROM geo_daily_view GROUP BY department_name)
SELECT row_number() OVER (ORDER BY within_sla_pct ASC NULLS LAST, department_name) AS rank, * FROM d
QUALIFY rank <= 20
