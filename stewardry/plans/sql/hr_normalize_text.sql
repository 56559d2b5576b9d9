SELECT employee_id, trim(full_name, ' ') AS full_name, lower(trim(department, ' ')) AS department,
       lower(trim(job_title, ' ')) AS job_title, hire_date, lower(trim(performance_rating, ' ')) AS performance_rating,
       experience_years, lower(trim(status, ' ')) AS status, lower(trim(work_mode, ' ')) AS work_mode, salary, year,
       lower(trim(country, ' ')) AS country, lower(trim(city, ' ')) AS city, age, lower(trim(job_level, ' ')) AS job_level,
       extracted_at
FROM hr_raw
