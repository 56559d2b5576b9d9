WITH f AS (
  SELECT max(CASE WHEN year = 1990 THEN forest_area_sqkm END) AS fs, max(CASE WHEN year = 2016 THEN forest_area_sqkm END) AS fe
  FROM forest_area WHERE country_code = 'WLD'
), l AS (
  SELECT max(CASE WHEN year = 1990 THEN total_area_sq_mi END) AS ls, max(CASE WHEN year = 2016 THEN total_area_sq_mi END) AS le
  FROM land_area WHERE country_code = 'WLD'
), nearest AS (
  SELECT country_name FROM land_area
  WHERE year = 2016 AND total_area_sq_mi * 2.59 < (SELECT fs - fe FROM f)
  ORDER BY total_area_sq_mi * 2.59 DESC, country_code ASC LIMIT 1
)
SELECT fs AS forest_start, fe AS forest_end, fs - fe AS total_loss,
       R2((fs - fe) / nullif(fs, 0) * 100) AS percent_loss,
       (SELECT country_name FROM nearest) AS nearest_below_name,
       R2(fs / nullif(ls * 2.59, 0) * 100) AS share_start,
       R2(fe / nullif(le * 2.59, 0) * 100) AS share_end
FROM f, l
