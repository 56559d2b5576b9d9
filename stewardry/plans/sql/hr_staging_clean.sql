WITH filled AS (
  SELECT *, coalesce(salary, 0) AS salary_f, coalesce(performance_rating, 'Unknown') AS rating_f,
         CASE WHEN hire_date IS NULL THEN experience_years
              ELSE CAST(year(AS_OF) - year(hire_date)
                   - CASE WHEN CAST(date_add(hire_date, to_years(CAST(year(AS_OF) - year(hire_date) AS INTEGER))) AS TIMESTAMP) > AS_OF
                          THEN 1 ELSE 0 END AS INTEGER) END AS exp_f
  FROM hr_raw
), staged AS (
  SELECT employee_id,
         trim(regexp_replace(trim(trim(regexp_replace(trim(full_name, ' '), '^(?:Mr|Mrs|Ms|Miss|Dr|Prof|Univ\.Prof|Dipl\.-Ing|Sig\.ra)\.?\s+', ''), ' '), ' '),
                             '\s+(?:(?:MBA|B\.Sc|B\.A|B\.Eng|Jr|Sr)\.?|II|III)$', ''), ' ') AS full_name,
         lower(trim(department, ' ')) AS department, lower(trim(job_title, ' ')) AS job_title, hire_date,
         lower(trim(rating_f, ' ')) AS performance_rating, CAST(exp_f AS SMALLINT) AS experience_years,
         lower(trim(status, ' ')) AS status, lower(trim(work_mode, ' ')) AS work_mode, salary_f AS salary, year,
         lower(trim(country, ' ')) AS country, lower(trim(city, ' ')) AS city, age, lower(trim(job_level, ' ')) AS job_level,
         extracted_at
  FROM filled
), flagged AS (
  SELECT *,
         (salary <= 0 OR performance_rating = 'unknown' OR experience_years < 0) AS bad,
         concat_ws('',
           CASE WHEN salary <= 0 THEN 'invalid_salary; ' END,
           CASE WHEN performance_rating = 'unknown' THEN 'invalid_performance_rating; ' END,
           CASE WHEN experience_years < 0 THEN 'invalid_experience_year; ' END,
           CASE WHEN job_level = 'junior' AND (job_title LIKE '%director%' OR job_title LIKE '%cfo%'
                     OR job_title LIKE '%chief%' OR job_title LIKE '%vp%') THEN 'check position and level' END) AS error_reason
  FROM staged
), quarantine AS (
  SELECT row_number() OVER (ORDER BY employee_id ASC NULLS FIRST, full_name ASC NULLS FIRST, error_reason ASC NULLS FIRST) AS quarantine_id,
         employee_id, full_name, error_reason, AS_OF AS failed_at
  FROM flagged WHERE bad
), accepted AS (
  SELECT employee_id, full_name, department, job_title, hire_date, performance_rating, experience_years, status,
         work_mode, salary, CAST(year AS SMALLINT) AS year, country, city, CAST(age AS SMALLINT) AS age, job_level
  FROM flagged f
  WHERE NOT EXISTS (SELECT 1 FROM quarantine q WHERE q.employee_id = f.employee_id)
), department_dim AS (
  SELECT row_number() OVER (ORDER BY department ASC NULLS FIRST) AS department_id, department
  FROM (SELECT DISTINCT department FROM accepted)
), location_dim AS (
  SELECT row_number() OVER (ORDER BY country ASC NULLS FIRST, city ASC NULLS FIRST) AS location_id, country, city
  FROM (SELECT DISTINCT country, city FROM accepted)
), star AS (
  SELECT a.employee_id, a.full_name, a.age, a.job_title, a.job_level, a.hire_date, a.status, d.department_id, a.department,
         l.location_id, a.country, a.city, a.salary, a.performance_rating, a.experience_years, a.work_mode, a.year AS hire_year
  FROM accepted a JOIN department_dim d ON a.department = d.department
  JOIN location_dim l ON a.country = l.country AND a.city = l.city
)
SELECT employee_id, full_name, department, job_title, hire_date, performance_rating, experience_years, status, work_mode, salary, year, country, city, age, job_level, extracted_at FROM staged
