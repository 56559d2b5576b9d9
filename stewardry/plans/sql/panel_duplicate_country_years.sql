SELECT 'forest_area' AS table_name, country_code, year, count(*) AS occurrences, count(DISTINCT forest_area_sqkm) AS distinct_values
FROM forest_area GROUP BY country_code, year HAVING count(*) > 1
UNION ALL
SELECT 'land_area', country_code, year, count(*), count(DISTINCT total_area_sq_mi)
FROM land_area GROUP BY country_code, year HAVING count(*) > 1
