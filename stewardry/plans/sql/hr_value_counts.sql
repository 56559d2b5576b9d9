WITH long AS (
  SELECT 'department' AS column_name, department AS value FROM hr_raw
  UNION ALL SELECT 'performance_rating', performance_rating FROM hr_raw
  UNION ALL SELECT 'status', status FROM hr_raw
  UNION ALL SELECT 'work_mode', work_mode FROM hr_raw
  UNION ALL SELECT 'country', country FROM hr_raw
  UNION ALL SELECT 'job_level', job_level FROM hr_raw
)
SELECT column_name, min(value) AS value, count(*) AS n FROM long GROUP BY column_name, lower(rtrim(value, ' '))
