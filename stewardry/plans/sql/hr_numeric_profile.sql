SELECT min(salary) AS min_salary, max(salary) AS max_salary, R2(avg(CAST(salary AS DOUBLE))) AS avg_salary,
       quantile_cont(salary, 0.5) AS median_salary, min(age) AS min_age, max(age) AS max_age,
       min(experience_years) AS min_exp, max(experience_years) AS max_exp
FROM hr_raw HAVING count(*) > 0
