SELECT day, sum(pct_vs_prev_day) AS pct_sum FROM kpi_volume_national_daily
WHERE day = (SELECT max(day) FROM kpi_volume_national_daily) GROUP BY day
