WITH d AS (SELECT DISTINCT dane_city_code AS code, plain(city_name) AS city, plain(department_name) AS department FROM dim_geo WHERE dane_city_code <> '00000'),
t AS (
  SELECT ticket_id, plain(city_name) AS city, plain(department_name) AS department,
         CASE WHEN regexp_full_match(left(clean(dane_city_code, '00000'), 5), '[0-9]+') THEN lpad(left(clean(dane_city_code, '00000'), 5), 5, '0')
              ELSE left(clean(dane_city_code, '00000'), 5) END AS code
  FROM tickets
), f AS (
  SELECT ticket_id, (SELECT min(code) FROM d WHERE d.code = t.code) AS by_code,
         (SELECT CASE WHEN count(DISTINCT code) = 1 THEN min(code) END FROM d WHERE d.city = t.city AND d.department = t.department) AS by_both,
         (SELECT CASE WHEN count(DISTINCT code) = 1 THEN min(code) END FROM d WHERE d.city = t.city) AS by_city
  FROM t
)
SELECT ticket_id, coalesce(by_code, by_both, by_city) AS dane_city_code,
       CASE WHEN by_code IS NOT NULL THEN 'code' WHEN by_both IS NOT NULL THEN 'city_department' WHEN by_city IS NOT NULL THEN 'city' ELSE 'none' END AS method
FROM f
