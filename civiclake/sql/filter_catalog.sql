SELECT min(day) AS min_day, max(day) AS max_day, list_sort(list(DISTINCT pqrs_type)) AS pqrs_types,
       list_sort(list(DISTINCT channel)) AS channels,
       (SELECT list_sort(list(DISTINCT department_name)) FROM kpi_volume_dept_daily) AS departments
FROM kpi_volume_national_daily
