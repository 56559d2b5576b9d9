WITH j AS (
  SELECT f.year, f.country_name, r.region, r.income_group, f.forest_area_sqkm,
         max(f.forest_area_sqkm) OVER (PARTITION BY f.year, r.region, r.income_group) AS m
  FROM forest_area f JOIN regions r ON f.country_name = r.country_name
  WHERE f.year IN (1990, 2016) AND f.country_name <> 'World' AND f.forest_area_sqkm IS NOT NULL
)
SELECT year, country_name, region, income_group, forest_area_sqkm FROM j WHERE forest_area_sqkm = m
