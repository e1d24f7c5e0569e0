-- Heights and weights further than three quartile distances outside the quartiles of their gender.
WITH g AS (
  SELECT athlete_code, height, weight,
         lower(regexp_replace(gender, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS gender
  FROM athletes
), m AS (
  SELECT athlete_code, 'height' AS measure, gender, trim(height, ' ') AS typed FROM g
  UNION ALL
  SELECT athlete_code, 'weight', gender, trim(weight, ' ') FROM g
), v AS (
  SELECT athlete_code, measure, gender, CAST(typed AS DOUBLE) AS value
  FROM m WHERE gender IN ('male', 'female') AND regexp_full_match(typed, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
), r AS (
  SELECT *, row_number() OVER (PARTITION BY measure, gender ORDER BY value) AS place,
         count(*) OVER (PARTITION BY measure, gender) AS n
  FROM v WHERE value > 0
), q AS (
  SELECT measure, gender, max(value) FILTER (place = (n + 3) // 4) AS q1, max(value) FILTER (place = (3 * n + 3) // 4) AS q3
  FROM r GROUP BY ALL
), l AS (
  SELECT measure, gender, q1 - 3 * (q3 - q1) AS low, q3 + 3 * (q3 - q1) AS high FROM q
)
SELECT athlete_code, measure, gender, value, low, high,
       CASE WHEN measure = 'height' AND 100 * value BETWEEN low AND high THEN 100 * value END AS corrected
FROM r JOIN l USING (measure, gender) WHERE value < low OR value > high
