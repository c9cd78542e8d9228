SELECT created_at::DATE AS day, predicted_type, predicted_priority, count(*) AS count, round_even(avg(score), 4) AS avg_score
FROM rule_predictions JOIN tickets USING (ticket_id) WHERE created_at IS NOT NULL GROUP BY ALL
