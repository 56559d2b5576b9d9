WITH s AS (
  SELECT lower(rtrim(job_level, ' ')) AS k, avg(CAST(salary AS DOUBLE)) AS mean_sal, stddev_samp(CAST(salary AS DOUBLE)) AS sd
  FROM hr_raw WHERE job_level IS NOT NULL AND salary IS NOT NULL GROUP BY 1
), names AS (
  SELECT lower(rtrim(full_name, ' ')) AS k FROM hr_raw WHERE full_name IS NOT NULL GROUP BY 1 HAVING count(*) > 1
)
SELECT 'duplicate_ids' AS rule,
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM hr_raw GROUP BY lower(rtrim(employee_id, ' ')) HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'future_hires', (SELECT count(*) FROM hr_raw WHERE CAST(hire_date AS TIMESTAMP) > AS_OF)
UNION ALL SELECT 'year_mismatch', (SELECT count(*) FROM hr_raw WHERE year(hire_date) <> year)
UNION ALL SELECT 'impossible_experience', (SELECT count(*) FROM hr_raw WHERE coalesce(experience_years > age - 18 OR age < 18 OR experience_years < 0, false))
UNION ALL SELECT 'title_level_conflict', (SELECT count(*) FROM hr_raw WHERE lower(rtrim(job_level, ' ')) = 'junior'
  AND (lower(job_title) LIKE '%director%' OR lower(job_title) LIKE '%cfo%' OR lower(job_title) LIKE '%chief%' OR lower(job_title) LIKE '%vp%'))
UNION ALL SELECT 'shared_names', (SELECT count(*) FROM hr_raw r JOIN names n ON lower(rtrim(r.full_name, ' ')) = n.k)
UNION ALL SELECT 'salary_outlier', (SELECT count(*) FROM hr_raw r JOIN s ON lower(rtrim(r.job_level, ' ')) = s.k
  WHERE s.sd > 0 AND abs(r.salary - s.mean_sal) / s.sd > 3)
