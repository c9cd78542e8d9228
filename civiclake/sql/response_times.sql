WITH t AS (SELECT ticket_id, clean(pqrs_type, 'P') AS pqrs_type, created_at, closed_at FROM tickets),
a AS (SELECT ticket_id, min(ts) AS answered_at FROM messages JOIN t USING (ticket_id) WHERE role = 'AGENT' AND ts >= created_at GROUP BY ticket_id)
SELECT pqrs_type, count(*) AS tickets, avg(epoch(answered_at - created_at) / 3600) AS first_response_hours,
       avg(epoch(closed_at - created_at) / 3600) FILTER (closed_at >= created_at) AS resolution_hours
FROM t LEFT JOIN a USING (ticket_id) GROUP BY pqrs_type
