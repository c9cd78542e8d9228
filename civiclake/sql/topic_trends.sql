WITH c AS (
  SELECT clean(department_name, 'unknown') AS department_name, date_trunc('week', created_at)::DATE AS week_start, topic, count(*) AS tickets
  FROM tickets JOIN ticket_topics USING (ticket_id) WHERE created_at IS NOT NULL GROUP BY ALL
)
SELECT c.*, row_number() OVER (PARTITION BY department_name, week_start ORDER BY c.tickets DESC, topic) AS rank,
       round_even(100 * (c.tickets - p.tickets) / p.tickets, 2) AS pct_vs_prev_week
FROM c LEFT JOIN (SELECT department_name, week_start + 7 AS week_start, topic, tickets FROM c) AS p USING (department_name, week_start, topic)
QUALIFY rank <= 5
