WITH f AS (
  SELECT r.region, f.year, sum(f.forest_area_sqkm) AS forest_sqkm
  FROM forest_area f JOIN regions r ON f.country_code = r.country_code
  WHERE r.region <> 'World' GROUP BY r.region, f.year
), l AS (
  SELECT r.region, l.year, sum(l.total_area_sq_mi * 2.59) AS land_sqkm
  FROM land_area l JOIN regions r ON l.country_code = r.country_code
  WHERE r.region <> 'World' GROUP BY r.region, l.year
)
SELECT f.region, f.year, forest_sqkm, land_sqkm, R2(forest_sqkm / nullif(land_sqkm, 0) * 100) AS forest_percent
FROM f JOIN l ON f.region = l.region AND f.year = l.year
