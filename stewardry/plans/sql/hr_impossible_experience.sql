SELECT employee_id, full_name, age, experience_years FROM hr_raw
WHERE coalesce(experience_years > age - 18 OR age < 18 OR experience_years < 0, false)
