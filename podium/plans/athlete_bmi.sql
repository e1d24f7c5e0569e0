-- BMI of every line with positive numeric height (cm) and weight (kg).
WITH t AS (
  SELECT line_id, file_name, line_no, loaded_at,
         CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
  FROM roster_lines
), s AS (
  SELECT line_id, text, string_split(regexp_replace(text, ',+$', ''), ',') AS f
  FROM t
  WHERE split_part(text, ',', 1) NOT IN ('code', chr(65279) || 'code')
)
, m AS (
  SELECT f[3] AS name, CASE WHEN regexp_full_match(trim(f[13], ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f[13], ' ') AS DOUBLE) END AS h, CASE WHEN regexp_full_match(trim(f[14], ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f[14], ' ') AS DOUBLE) END AS w FROM s WHERE len(f) >= 14
)
SELECT name, w / ((h / 100) * (h / 100)) AS bmi FROM m WHERE h > 0 AND w > 0
