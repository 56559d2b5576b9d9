SELECT year, sum(CASE WHEN country_code = 'WLD' THEN forest_area_sqkm END) AS world_forest_sqkm,
       sum(CASE WHEN country_code <> 'WLD' THEN forest_area_sqkm END) AS territory_forest_sqkm,
       count(DISTINCT CASE WHEN country_code <> 'WLD' AND forest_area_sqkm IS NOT NULL THEN country_code END) AS territories,
       sum(CASE WHEN country_code = 'WLD' THEN forest_area_sqkm END) - sum(CASE WHEN country_code <> 'WLD' THEN forest_area_sqkm END) AS gap
FROM forest_area GROUP BY year
