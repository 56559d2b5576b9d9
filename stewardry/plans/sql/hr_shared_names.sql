WITH g AS (
  SELECT lower(rtrim(full_name, ' ')) AS k, count(*) AS counts FROM hr_raw
  WHERE full_name IS NOT NULL GROUP BY 1 HAVING count(*) > 1
)
SELECT r.*, g.counts FROM hr_raw r JOIN g ON lower(rtrim(r.full_name, ' ')) = g.k
