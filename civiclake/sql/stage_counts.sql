SELECT 'raw_to_bronze' AS stage, 'bronze' AS table_name, count(*) AS rows_in, count(*) FILTER (reject_reason IS NULL) AS rows_out, count(reject_reason) AS rows_rejected FROM parsed
UNION ALL SELECT 'bronze_to_silver', 'tickets', (SELECT count(*) FROM events WHERE event_type = 'TICKET_CREATED'), count(*), 0 FROM tickets
UNION ALL SELECT 'bronze_to_silver', 'messages', count(*), count(*), 0 FROM events WHERE event_type = 'MESSAGE_ADDED'
UNION ALL SELECT 'bronze_to_silver', 'status_events', count(*), count(*), 0 FROM events WHERE event_type = 'STATUS_CHANGED'
UNION ALL SELECT 'bronze_to_silver', 'preclassification', count(*), count(*), 0 FROM tickets
UNION ALL SELECT 'silver_to_gold', name, (SELECT count(*) FROM tickets), n, 0 FROM (
  SELECT 'kpi_volume_daily' AS name, count(*) AS n FROM kpi_volume_daily UNION ALL SELECT 'kpi_volume_geo_daily', count(*) FROM kpi_volume_geo_daily
  UNION ALL SELECT 'kpi_backlog_daily', count(*) FROM kpi_backlog_daily UNION ALL SELECT 'kpi_backlog_geo_daily', count(*) FROM kpi_backlog_geo_daily
  UNION ALL SELECT 'kpi_sla_daily', count(*) FROM kpi_sla_daily UNION ALL SELECT 'kpi_sla_geo_daily', count(*) FROM kpi_sla_geo_daily
  UNION ALL SELECT 'kpi_volume_dept_daily', count(*) FROM kpi_volume_dept_daily UNION ALL SELECT 'kpi_volume_national_daily', count(*) FROM kpi_volume_national_daily)
