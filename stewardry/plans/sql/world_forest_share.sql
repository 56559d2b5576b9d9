SELECT f.year, R2(f.forest_area_sqkm / nullif(l.total_area_sq_mi * 2.59, 0) * 100) AS forest_percentage
FROM forest_area f JOIN land_area l ON f.country_code = l.country_code AND f.year = l.year
WHERE f.country_code = 'WLD' AND f.year IN (1990, 2016)
