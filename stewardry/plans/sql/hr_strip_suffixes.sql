SELECT employee_id, full_name AS full_name_raw,
       trim(regexp_replace(trim(full_name, ' '), '\s+(?:(?:MBA|B\.Sc|B\.A|B\.Eng|Jr|Sr)\.?|II|III)$', ''), ' ') AS full_name
FROM hr_raw
