SELECT (SELECT sum(tickets_count) FROM kpi_volume_national_daily) AS total_national,
       (SELECT sum(tickets_count) FROM kpi_volume_dept_daily) AS total_department,
       (SELECT round(avg(within_sla_pct), 2) FROM geo_daily_view) AS avg_sla,
       (SELECT sum(backlog_count) FROM geo_daily_view) AS total_backlog,
       (SELECT sum(pct_vs_prev_day) FROM kpi_volume_national_daily
        WHERE day = (SELECT max(day) FROM kpi_volume_national_daily)) AS latest_day_change
