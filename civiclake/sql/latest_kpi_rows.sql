SELECT day, channel, pqrs_type, tickets_count FROM kpi_volume_daily ORDER BY day DESC, channel, pqrs_type LIMIT 20
