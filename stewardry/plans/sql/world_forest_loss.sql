SELECT a.forest_area_sqkm - b.forest_area_sqkm AS total_loss,
       R2((a.forest_area_sqkm - b.forest_area_sqkm) / nullif(a.forest_area_sqkm, 0) * 100) AS percent_loss
FROM forest_area a JOIN forest_area b ON a.country_code = b.country_code
WHERE a.country_code = 'WLD' AND a.year = 1990 AND b.year = 2016
