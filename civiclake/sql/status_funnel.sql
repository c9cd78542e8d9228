WITH e AS (SELECT status_to AS status, ticket_id FROM status_events SEMI JOIN tickets USING (ticket_id) WHERE status_to IS NOT NULL),
s AS (SELECT status, count(DISTINCT ticket_id) AS tickets, count(*) AS events FROM e GROUP BY status),
p AS (SELECT unnest(['RADICATED', 'CLASSIFIED', 'ASSIGNED', 'IN_PROGRESS', 'RESPONDED', 'CLOSED', 'ARCHIVED']) AS status, generate_subscripts([1, 2, 3, 4, 5, 6, 7], 1) AS at)
SELECT s.status, s.tickets, s.events, round_even(100 * s.tickets / before.tickets, 2) AS conversion_pct
FROM s LEFT JOIN p USING (status) LEFT JOIN p AS q ON q.at = p.at - 1 LEFT JOIN s AS before ON before.status = q.status
