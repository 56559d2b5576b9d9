SELECT * EXCLUDE (rn) FROM (
  SELECT r.*, count(*) OVER (PARTITION BY employee_id) AS records,
         row_number() OVER (PARTITION BY employee_id ORDER BY extracted_at DESC) AS rn
  FROM hr_raw r WHERE employee_id IS NOT NULL
) WHERE rn = 1
