SELECT CASE grouping(region_name, department_name, city_name) WHEN 0 THEN 'city' WHEN 1 THEN 'department' WHEN 3 THEN 'region' ELSE 'total' END AS level,
       region_name, department_name, city_name, count(*) AS tickets
FROM ticket_geography GROUP BY ROLLUP (region_name, department_name, city_name)
