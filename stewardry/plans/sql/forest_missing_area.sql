SELECT * FROM forest_area WHERE forest_area_sqkm IS NULL
