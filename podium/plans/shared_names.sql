-- Name keys held by at least two athletes.
WITH k AS (
  SELECT upper(regexp_replace(regexp_replace(regexp_replace(replace(name, ',', ' '), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '\s+', ' ', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS name_key, country_code
  FROM athletes
)
SELECT name_key, CAST(count(*) AS BIGINT) AS athletes, CAST(count(DISTINCT country_code) AS BIGINT) AS countries
FROM k WHERE name_key IS NOT NULL AND name_key <> '' GROUP BY 1 HAVING count(*) >= 2
