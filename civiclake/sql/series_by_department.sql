SELECT day, department_name, sum(tickets_count) AS tickets_count FROM kpi_volume_dept_daily GROUP BY ALL
