SELECT employee_id, full_name AS full_name_raw,
       trim(regexp_replace(trim(full_name, ' '), '^(?:Mr|Mrs|Ms|Miss|Dr|Prof|Univ\.Prof|Dipl\.-Ing|Sig\.ra)\.?\s+', ''), ' ') AS full_name
FROM hr_raw
