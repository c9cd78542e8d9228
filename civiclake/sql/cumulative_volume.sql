SELECT day, pqrs_type, channel, tickets_count,
       sum(tickets_count) OVER (PARTITION BY pqrs_type, channel, date_trunc('month', day) ORDER BY day) AS mtd,
       sum(tickets_count) OVER (PARTITION BY pqrs_type, channel, date_trunc('year', day) ORDER BY day) AS ytd,
       CASE WHEN tickets_mavg_7d = 0 THEN 0 ELSE round(100 * (tickets_count - tickets_mavg_7d) / tickets_mavg_7d, 2) END AS pct_vs_mavg_7d
FROM kpi_volume_national_daily
