WITH loss AS (
  SELECT a.forest_area_sqkm - b.forest_area_sqkm AS total_loss
  FROM forest_area a JOIN forest_area b ON a.country_code = b.country_code
  WHERE a.country_code = 'WLD' AND a.year = 1990 AND b.year = 2016
)
SELECT country_code, country_name, year, total_area_sq_mi, total_area_sq_mi * 2.59 AS total_area_sqkm
FROM land_area WHERE year = 2016 AND total_area_sq_mi * 2.59 < (SELECT total_loss FROM loss)
ORDER BY total_area_sqkm DESC, country_code ASC LIMIT 1
