WITH before_after AS (
  SELECT salary AS r_salary, coalesce(salary, 0) AS s_salary,
         performance_rating AS r_rating, lower(trim(coalesce(performance_rating, 'Unknown'), ' ')) AS s_rating,
         experience_years AS r_exp,
         CASE WHEN hire_date IS NULL THEN experience_years
              ELSE CAST(year(AS_OF) - year(hire_date)
                   - CASE WHEN CAST(date_add(hire_date, to_years(CAST(year(AS_OF) - year(hire_date) AS INTEGER))) AS TIMESTAMP) > AS_OF
                          THEN 1 ELSE 0 END AS INTEGER) END AS s_exp,
         full_name AS r_name,
         trim(regexp_replace(trim(trim(regexp_replace(trim(full_name, ' '), '^(?:Mr|Mrs|Ms|Miss|Dr|Prof|Univ\.Prof|Dipl\.-Ing|Sig\.ra)\.?\s+', ''), ' '), ' '),
                             '\s+(?:(?:MBA|B\.Sc|B\.A|B\.Eng|Jr|Sr)\.?|II|III)$', ''), ' ') AS s_name,
         department AS r_dep, lower(trim(department, ' ')) AS s_dep, job_title AS r_title, lower(trim(job_title, ' ')) AS s_title,
         status AS r_status, lower(trim(status, ' ')) AS s_status, work_mode AS r_mode, lower(trim(work_mode, ' ')) AS s_mode,
         country AS r_country, lower(trim(country, ' ')) AS s_country, city AS r_city, lower(trim(city, ' ')) AS s_city,
         job_level AS r_level, lower(trim(job_level, ' ')) AS s_level
  FROM hr_raw
), counted AS (
  SELECT 'salary' AS column_name, count(*) FILTER (WHERE r_salary IS DISTINCT FROM s_salary) AS changed_rows, count(*) FILTER (WHERE r_salary IS NULL AND s_salary IS NOT NULL) AS filled_nulls FROM before_after
  UNION ALL SELECT 'performance_rating', count(*) FILTER (WHERE r_rating IS DISTINCT FROM s_rating), count(*) FILTER (WHERE r_rating IS NULL AND s_rating IS NOT NULL) FROM before_after
  UNION ALL SELECT 'experience_years', count(*) FILTER (WHERE r_exp IS DISTINCT FROM s_exp), count(*) FILTER (WHERE r_exp IS NULL AND s_exp IS NOT NULL) FROM before_after
  UNION ALL SELECT 'full_name', count(*) FILTER (WHERE r_name IS DISTINCT FROM s_name), count(*) FILTER (WHERE r_name IS NULL AND s_name IS NOT NULL) FROM before_after
  UNION ALL SELECT 'department', count(*) FILTER (WHERE r_dep IS DISTINCT FROM s_dep), count(*) FILTER (WHERE r_dep IS NULL AND s_dep IS NOT NULL) FROM before_after
  UNION ALL SELECT 'job_title', count(*) FILTER (WHERE r_title IS DISTINCT FROM s_title), count(*) FILTER (WHERE r_title IS NULL AND s_title IS NOT NULL) FROM before_after
  UNION ALL SELECT 'status', count(*) FILTER (WHERE r_status IS DISTINCT FROM s_status), count(*) FILTER (WHERE r_status IS NULL AND s_status IS NOT NULL) FROM before_after
  UNION ALL SELECT 'work_mode', count(*) FILTER (WHERE r_mode IS DISTINCT FROM s_mode), count(*) FILTER (WHERE r_mode IS NULL AND s_mode IS NOT NULL) FROM before_after
  UNION ALL SELECT 'country', count(*) FILTER (WHERE r_country IS DISTINCT FROM s_country), count(*) FILTER (WHERE r_country IS NULL AND s_country IS NOT NULL) FROM before_after
  UNION ALL SELECT 'city', count(*) FILTER (WHERE r_city IS DISTINCT FROM s_city), count(*) FILTER (WHERE r_city IS NULL AND s_city IS NOT NULL) FROM before_after
  UNION ALL SELECT 'job_level', count(*) FILTER (WHERE r_level IS DISTINCT FROM s_level), count(*) FILTER (WHERE r_level IS NULL AND s_level IS NOT NULL) FROM before_after
)
SELECT * FROM counted WHERE changed_rows > 0
