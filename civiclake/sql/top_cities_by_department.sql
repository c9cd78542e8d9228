WITH c AS (SELECT department_name, dane_city_code, city_name, count(*) AS tickets FROM ticket_geography GROUP BY ALL)
SELECT department_name, dane_city_code, city_name, tickets FROM c
QUALIFY row_number() OVER (PARTITION BY department_name ORDER BY tickets DESC, dane_city_code, city_name) <= 5
