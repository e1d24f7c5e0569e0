WITH measured AS (
  SELECT delegation_code, squad_no, delivered_at, athlete_code, entry_id,
    CASE WHEN regexp_full_match(trim(height, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(height, ' ') AS DOUBLE) END AS h,
    CASE WHEN regexp_full_match(trim(weight, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(weight, ' ') AS DOUBLE) END AS w
  FROM entry_lists
), members AS (
  SELECT * FROM measured
  QUALIFY row_number() OVER (PARTITION BY delegation_code, squad_no, delivered_at, athlete_code ORDER BY entry_id DESC) = 1
), lists AS (
  SELECT *, lag(delivered_at) OVER (PARTITION BY delegation_code, squad_no ORDER BY delivered_at) AS before
  FROM (SELECT DISTINCT delegation_code, squad_no, delivered_at FROM entry_lists)
), added AS (
  SELECT l.delegation_code, l.squad_no, l.delivered_at, count(*) FILTER (WHERE o.athlete_code IS NULL) AS added,
    count(*) FILTER (WHERE (n.h > 0 AND o.h > 0 AND n.h <> o.h) OR (n.w > 0 AND o.w > 0 AND n.w <> o.w)) AS remeasured
  FROM lists l JOIN members n USING (delegation_code, squad_no, delivered_at)
  LEFT JOIN members o ON o.delegation_code = l.delegation_code AND o.squad_no = l.squad_no AND o.delivered_at = l.before AND o.athlete_code = n.athlete_code
  WHERE l.before IS NOT NULL GROUP BY ALL
), dropped AS (
  SELECT l.delegation_code, l.squad_no, l.delivered_at, count(*) AS dropped
  FROM lists l JOIN members o ON o.delegation_code = l.delegation_code AND o.squad_no = l.squad_no AND o.delivered_at = l.before
  WHERE NOT EXISTS (SELECT 1 FROM members n WHERE n.delegation_code = l.delegation_code AND n.squad_no = l.squad_no
    AND n.delivered_at = l.delivered_at AND n.athlete_code = o.athlete_code)
  GROUP BY ALL
)
SELECT delegation_code, CAST(date_trunc('week', delivered_at) AS DATE) AS week_start, count(*) AS lists,
  CAST(sum(coalesce(added, 0)) AS BIGINT) AS added, CAST(sum(coalesce(dropped, 0)) AS BIGINT) AS dropped,
  CAST(sum(coalesce(remeasured, 0)) AS BIGINT) AS remeasured
FROM lists LEFT JOIN added USING (delegation_code, squad_no, delivered_at) LEFT JOIN dropped USING (delegation_code, squad_no, delivered_at)
GROUP BY ALL
