SELECT employee_id, hire_date, year FROM hr_raw WHERE year(hire_date) <> year
