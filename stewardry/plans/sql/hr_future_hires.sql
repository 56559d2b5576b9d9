SELECT employee_id, full_name, hire_date FROM hr_raw WHERE CAST(hire_date AS TIMESTAMP) > AS_OF
