SELECT year, forest_area_sqkm AS total_forest FROM forest_area WHERE country_code = 'WLD' AND year IN (1990, 2016)
