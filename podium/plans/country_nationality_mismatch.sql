-- Athletes per differing (country, nationality) pair.
WITH c AS (
  SELECT regexp_replace(replace(country, '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS country, regexp_replace(replace(nationality, '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS nationality
  FROM athletes
)
SELECT country, nationality, CAST(count(*) AS BIGINT) AS athletes
FROM c
WHERE country IS NOT NULL AND nationality IS NOT NULL AND country NOT IN ('', '0') AND nationality NOT IN ('', '0')
  AND lower(country) <> lower(nationality)
GROUP BY 1, 2
