SELECT employee_id, full_name, hire_date, experience_years AS experience_years_raw,
       CASE WHEN hire_date IS NULL THEN experience_years
            ELSE CAST(year(AS_OF) - year(hire_date)
                 - CASE WHEN CAST(date_add(hire_date, to_years(CAST(year(AS_OF) - year(hire_date) AS INTEGER))) AS TIMESTAMP) > AS_OF
                        THEN 1 ELSE 0 END AS INTEGER) END AS experience_years
FROM hr_raw
