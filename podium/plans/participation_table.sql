WITH a AS (
  SELECT athlete_code, country_code AS delegation,
    CASE WHEN regexp_replace(lower(gender), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') IN ('male', 'female')
      THEN regexp_replace(lower(gender), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') ELSE 'unrecognised' END AS gender,
    list_distinct(list_filter(list_transform(disciplines, lambda d: lower(trim(d, ' '))), lambda d: d <> '')) AS ds
  FROM athletes
), x AS (
  SELECT athlete_code, delegation, gender, CAST(NULL AS VARCHAR) AS discipline FROM a
  UNION ALL SELECT athlete_code, delegation, gender, unnest(ds) FROM a
), counted AS (
  SELECT delegation, discipline, gender, grouping(delegation) AS whole, count(*) AS athletes
  FROM x GROUP BY GROUPING SETS ((discipline), (discipline, delegation), (discipline, gender), (discipline, delegation, gender))
)
SELECT delegation, discipline, gender, athletes FROM counted WHERE delegation IS NOT NULL OR whole = 1
