-- Not a full oracle: tickets come from parsed events, so this statement is only used
-- through the ticket table the test registers as `tickets`.
SELECT t.dane_city_code, t.year, t.tickets, p.population, 100000.0 * t.tickets / p.population AS rate
FROM (
    SELECT CASE WHEN regexp_full_match(trim(dane_city_code), '[0-9]+') AND length(trim(dane_city_code)) < 5
                THEN lpad(trim(dane_city_code), 5, '0') ELSE trim(dane_city_code) END AS dane_city_code,
           year(created_at) AS year, count(*) AS tickets
    FROM tickets WHERE created_at IS NOT NULL GROUP BY 1, 2
) t
JOIN (SELECT DISTINCT dane_city_code, year, population FROM municipal_population) p
  ON p.dane_city_code = t.dane_city_code AND p.year = t.year
