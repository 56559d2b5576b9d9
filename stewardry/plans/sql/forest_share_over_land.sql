SELECT f.country_code, f.country_name, f.year, f.forest_area_sqkm, l.total_area_sq_mi * 2.59 AS total_area_sqkm
FROM forest_area f JOIN land_area l ON f.country_name = l.country_name AND f.year = l.year
WHERE f.forest_area_sqkm > l.total_area_sq_mi * 2.59
