SELECT DISTINCT f.country_code, f.country_name,
       EXISTS (SELECT 1 FROM regions r WHERE r.country_code = f.country_code) AS code_matches
FROM forest_area f
WHERE NOT EXISTS (SELECT 1 FROM regions r WHERE r.country_name = f.country_name)
