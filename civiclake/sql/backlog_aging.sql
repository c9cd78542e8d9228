WITH o AS (SELECT current_status, priority, DATE '2026-03-01' - created_at::DATE AS age FROM tickets
           WHERE closed_at IS NULL AND created_at <= TIMESTAMPTZ '2026-03-01 00:00:00+00')
SELECT current_status, priority, CASE WHEN age <= 3 THEN '0-3' WHEN age <= 7 THEN '4-7' WHEN age <= 15 THEN '8-15' ELSE '>15' END AS bucket, count(*) AS tickets
FROM o GROUP BY ALL
