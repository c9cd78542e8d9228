WITH r AS (SELECT DISTINCT ticket_id FROM status_events WHERE status_to = 'REOPENED')
SELECT clean(pqrs_type, 'P') AS pqrs_type, clean(department_name, 'unknown') AS department_name, count(*) AS tickets, count(r.ticket_id) AS reopened,
       round_even(100 * count(r.ticket_id) / count(*), 2) AS reopen_pct
FROM tickets LEFT JOIN r USING (ticket_id) GROUP BY 1, 2
