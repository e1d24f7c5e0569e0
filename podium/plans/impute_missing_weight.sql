-- Weight predicted from height for recognised-gender athletes without a usable weight.
WITH r AS (
  SELECT athlete_code, lower(regexp_replace(gender, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS g, CASE WHEN regexp_full_match(trim(height, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(height, ' ') AS DOUBLE) END AS h, CASE WHEN regexp_full_match(trim(weight, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(weight, ' ') AS DOUBLE) END AS w FROM athletes
), m AS (
  SELECT athlete_code, g AS gender, h, w FROM r WHERE g IN ('male', 'female') AND h > 0 AND w > 0
), fit AS (
  SELECT gender, CAST(count(*) AS BIGINT) AS n, covar_pop(h, w) / var_pop(h) AS slope,
         avg(w) - covar_pop(h, w) / var_pop(h) * avg(h) AS intercept,
         CASE WHEN var_pop(w) > 0 THEN covar_pop(h, w) * covar_pop(h, w) / (var_pop(h) * var_pop(w)) END AS r2
  FROM m GROUP BY gender HAVING count(*) >= 2 AND min(h) < max(h)
)
SELECT r.athlete_code, r.g AS gender, r.h AS height, fit.intercept + fit.slope * r.h AS predicted_weight
FROM r JOIN fit ON r.g = fit.gender
WHERE r.h > 0 AND (r.w IS NULL OR r.w <= 0)
