SELECT min(employee_id) AS employee_id, count(*) AS occurrences
FROM hr_raw GROUP BY lower(rtrim(employee_id, ' ')) HAVING count(*) > 1
