WITH p AS (
  SELECT b.country_name, b.forest_area_sqkm - a.forest_area_sqkm AS forest_dif
  FROM forest_area b JOIN forest_area a ON a.country_name = b.country_name
  WHERE b.year = 2016 AND a.year = 1990 AND b.country_name <> 'World'
)
SELECT country_name, forest_dif, CAST(rank() OVER (ORDER BY forest_dif DESC NULLS LAST) AS INTEGER) AS forest_rank FROM p
