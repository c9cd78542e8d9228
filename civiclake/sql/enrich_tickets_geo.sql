WITH d AS (SELECT DISTINCT ON (dane_city_code) * FROM dim_geo ORDER BY dane_city_code, department_name, city_name)
SELECT ticket_id, left(coalesce(clean(d.region_name, NULL), clean(t.region, NULL)), 50) AS region_name,
       left(coalesce(clean(d.department_name, NULL), clean(t.department_name, NULL), clean(t.region, NULL)), 50) AS department_name,
       left(coalesce(clean(d.city_name, NULL), clean(t.city_name, NULL)), 100) AS city_name
FROM tickets AS t LEFT JOIN d ON d.dane_city_code = clean(t.dane_city_code, NULL)
