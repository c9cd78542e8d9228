WITH t AS (
  SELECT topic, (closed_at > sla_due_at)::INT AS late FROM tickets JOIN ticket_topics USING (ticket_id)
  WHERE closed_at IS NOT NULL AND sla_due_at IS NOT NULL
)
SELECT k.topic, count(*) FILTER (t.topic = k.topic) AS closed, coalesce(sum(late) FILTER (t.topic = k.topic), 0) AS late,
       round_even(100 * avg(late) FILTER (t.topic = k.topic), 2) AS late_pct, corr((t.topic = k.topic)::INT, late) AS correlation
FROM t, (SELECT DISTINCT topic FROM t) k GROUP BY k.topic
