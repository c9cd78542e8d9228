SELECT day, pqrs_type, sum(tickets_count) AS tickets_count FROM kpi_volume_national_daily GROUP BY ALL
