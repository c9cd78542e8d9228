SELECT row_number() OVER (ORDER BY b DESC NULLS FIRST, department_name) AS rank, department_name, b AS backlog_count
FROM (SELECT department_name, sum(backlog_count) AS b FROM geo_daily_view GROUP BY department_name)
QUALIFY rank <= 20
