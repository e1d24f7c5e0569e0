-- Largest positive numeric weight.
WITH t AS (
  SELECT line_id, file_name, line_no, loaded_at,
         CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
  FROM roster_lines
), s AS (
  SELECT line_id, text, string_split(regexp_replace(text, ',+$', ''), ',') AS f
  FROM t
  WHERE split_part(text, ',', 1) NOT IN ('code', chr(65279) || 'code')
)
SELECT max(w) AS max_weight
FROM (SELECT CASE WHEN regexp_full_match(trim(f[14], ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f[14], ' ') AS DOUBLE) END AS w FROM s WHERE len(f) >= 14)
WHERE w > 0
HAVING count(w) > 0
