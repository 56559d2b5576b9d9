SELECT f.country_code, f.country_name, f.year, f.forest_area_sqkm, l.total_area_sq_mi * 2.59 AS total_area_sqkm,
       R2(f.forest_area_sqkm / nullif(l.total_area_sq_mi * 2.59, 0) * 100) AS forest_percentage
FROM forest_area f JOIN land_area l ON f.country_name = l.country_name AND f.year = l.year
