WITH t AS (
    SELECT CAST(created_at AS DATE) AS created, CAST(closed_at AS DATE) AS closed,
           coalesce(nullif(trim(department_name, E' \t\r\n'), ''), 'unknown') AS department_name,
           coalesce(nullif(trim(coalesce(pqrs_type, 'P'), E' \t\r\n'), ''), 'unknown') AS pqrs_type
    FROM tickets),
ends AS (
    SELECT CAST(unnest(generate_series(date_trunc('month', min(created)), date_trunc('month', max(created)), INTERVAL 1 MONTH))
                + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS period_end FROM t),
keys AS (SELECT DISTINCT department_name, pqrs_type FROM t)
SELECT period_end, k.department_name, k.pqrs_type,
       count(t.created) FILTER (WHERE t.created <= period_end AND (t.closed IS NULL OR t.closed > period_end)) AS backlog
FROM ends CROSS JOIN keys k JOIN t ON t.department_name = k.department_name AND t.pqrs_type = k.pqrs_type
GROUP BY ALL
