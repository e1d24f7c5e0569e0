-- Mean of positive numeric heights.
WITH t AS (
  SELECT line_id, file_name, line_no, loaded_at,
         CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
  FROM roster_lines
), s AS (
  SELECT line_id, text, string_split(regexp_replace(text, ',+$', ''), ',') AS f
  FROM t
  WHERE split_part(text, ',', 1) NOT IN ('code', chr(65279) || 'code')
)
SELECT avg(h) AS mean_height
FROM (SELECT CASE WHEN regexp_full_match(trim(f[13], ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f[13], ' ') AS DOUBLE) END AS h FROM s WHERE len(f) >= 13)
WHERE h > 0
HAVING count(h) > 0
