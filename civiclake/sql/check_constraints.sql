WITH t AS (SELECT tickets.* EXCLUDE (department_name, city_name, dane_city_code), g.region_name, g.department_name, g.city_name, g.dane_city_code
           FROM tickets JOIN ticket_geography AS g USING (ticket_id)),
n AS (
  SELECT 'tickets' AS table_name, unnest(['not_null:ticket_id', 'not_null:pqrs_type', 'not_null:priority', 'not_null:current_status', 'not_null:created_at',
    'max_length:pqrs_type:1', 'max_length:dane_city_code:5', 'max_length:region_name:50', 'max_length:department_name:50', 'max_length:city_name:100']) AS constraint_name,
    unnest([count(*) - count(ticket_id), count(*) - count(pqrs_type), count(*) - count(priority), count(*) - count(current_status), count(*) - count(created_at),
      count(*) FILTER (length(pqrs_type) > 1), count(*) FILTER (length(dane_city_code) > 5), count(*) FILTER (length(region_name) > 50),
      count(*) FILTER (length(department_name) > 50), count(*) FILTER (length(city_name) > 100)]) AS violations FROM t
  UNION ALL SELECT 'messages', 'not_null:message_id', count(*) - count(message_id) FROM messages
  UNION ALL SELECT 'status_events', 'not_null:event_id', count(*) - count(event_id) FROM status_events
  UNION ALL SELECT 'preclassification', unnest(['not_null:ticket_id', 'not_null:run_id', 'not_null:model_version']),
    unnest([count(*) - count(ticket_id), count(*) - count(run_id), count(*) - count(model_version)]) FROM preclassification
  UNION ALL SELECT 'dim_geo', 'not_null:dane_city_code', count(*) - count(dane_city_code) FROM dim_geo
), u AS (
  SELECT 'tickets' AS table_name, 'unique:ticket_id' AS constraint_name, ticket_id AS k FROM tickets
  UNION ALL SELECT 'messages', 'unique:message_id', message_id FROM messages
  UNION ALL SELECT 'status_events', 'unique:event_id', event_id FROM status_events
  UNION ALL SELECT 'preclassification', 'unique:ticket_id,run_id,model_version', concat_ws('/', ticket_id, run_id, model_version) FROM preclassification
  UNION ALL SELECT 'dim_geo', 'unique:dane_city_code', dane_city_code FROM dim_geo
), r AS (
  SELECT 'messages' AS table_name, ticket_id FROM messages UNION ALL SELECT 'status_events', ticket_id FROM status_events
  UNION ALL SELECT 'preclassification', ticket_id FROM preclassification
)
FROM n
UNION ALL SELECT table_name, constraint_name, coalesce(sum(c) FILTER (c > 1), 0) FROM (SELECT table_name, constraint_name, k, count(*) AS c FROM u GROUP BY ALL) GROUP BY ALL
UNION ALL SELECT table_name, 'foreign_key:ticket_id', count(*) FILTER (ticket_id NOT IN (SELECT ticket_id FROM tickets)) FROM r GROUP BY table_name
