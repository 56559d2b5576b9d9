SELECT employee_id, full_name AS full_name_raw,
       trim(regexp_replace(full_name, 's+(MBA.?|B.Sc.?|B.A.?|B.Eng.?|II|III|Jr.?|Sr.?)$', ''), ' ') AS full_name
FROM hr_raw
