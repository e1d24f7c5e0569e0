-- Athletes per country and five-year age band.
WITH r AS (
  SELECT athlete_code, name, country_code, nationality, disciplines,
         CASE WHEN replace(country, '"', '') NOT IN ('', '0') THEN replace(country, '"', '') END AS country,
         lower(regexp_replace(gender, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS g0,
         CASE WHEN regexp_full_match(trim(height, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(height, ' ') AS DOUBLE) END AS h0, CASE WHEN regexp_full_match(trim(weight, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(weight, ' ') AS DOUBLE) END AS w0,
         CASE WHEN regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(birth_date, '%Y-%m-%d') AS DATE) END AS birth
  FROM athletes
), a AS (
  SELECT athlete_code, name, country_code, nationality, disciplines, country, birth,
         CASE WHEN g0 IN ('male', 'female') THEN g0 END AS gender,
         CASE WHEN h0 > 0 THEN h0 END AS h, CASE WHEN w0 > 0 THEN w0 END AS w,
         CAST(trunc((20240726 - (year(birth) * 10000 + month(birth) * 100 + day(birth))) / 10000.0) AS BIGINT) AS age
  FROM r
), d AS (
  SELECT * EXCLUDE (discs), unnest(discs) AS discipline FROM (
    SELECT a.*, list_distinct(list_filter(list_transform(disciplines, lambda x: lower(trim(x, ' '))),
                                          lambda x: x IS NOT NULL AND x <> '')) AS discs
    FROM a)
)
SELECT country, CAST(5 * floor(age / 5) AS INTEGER) AS band_start, CAST(count(*) AS BIGINT) AS athletes
FROM a WHERE country IS NOT NULL AND age IS NOT NULL GROUP BY 1, 2
