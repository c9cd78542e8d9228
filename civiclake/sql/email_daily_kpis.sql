SELECT day, tenant_id, count(*) AS total_emails, count(*) FILTER (pqrs_type = 'P') AS petitions, count(*) FILTER (pqrs_type = 'Q') AS complaints,
       count(*) FILTER (pqrs_type = 'R') AS claims, count(*) FILTER (pqrs_type = 'S') AS suggestions, avg(priority_score) AS avg_priority, avg((priority_score = 1)::INT) AS high_priority_ratio
FROM silver_email GROUP BY day, tenant_id
