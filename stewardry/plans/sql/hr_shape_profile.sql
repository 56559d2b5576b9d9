SELECT count(*) AS total_rows, count(DISTINCT lower(rtrim(employee_id, ' '))) AS unique_employees,
       min(hire_date) AS earliest_hire, max(hire_date) AS latest_hire,
       count(DISTINCT lower(rtrim(country, ' '))) AS countries, count(DISTINCT lower(rtrim(department, ' '))) AS departments
FROM hr_raw
