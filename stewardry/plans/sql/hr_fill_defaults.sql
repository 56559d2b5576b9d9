SELECT employee_id, full_name, department, job_title, hire_date,
       coalesce(performance_rating, 'Unknown') AS performance_rating, experience_years, status, work_mode,
       coalesce(salary, 0) AS salary, year, country, city, age, job_level, extracted_at
FROM hr_raw
