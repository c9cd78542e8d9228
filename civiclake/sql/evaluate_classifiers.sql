WITH l AS (SELECT DISTINCT ON (ticket_id) ticket_id, reviewed_type AS label FROM ticket_reviews ORDER BY ticket_id, reviewed_at DESC, reviewed_type),
p AS (SELECT 'upstream' AS model, ticket_id, predicted_type FROM preclassification UNION ALL SELECT 'rules', ticket_id, predicted_type FROM rule_predictions),
j AS (SELECT * FROM p JOIN l USING (ticket_id))
SELECT model, t.pqrs_type, count(*) FILTER (label = t.pqrs_type) AS support, count(*) FILTER (predicted_type = t.pqrs_type) AS predicted,
       count(*) FILTER (label = t.pqrs_type AND predicted_type = t.pqrs_type) AS correct, avg((label = predicted_type)::INT) AS accuracy
FROM j, (SELECT unnest(['P', 'Q', 'R', 'S']) AS pqrs_type) AS t GROUP BY ALL
