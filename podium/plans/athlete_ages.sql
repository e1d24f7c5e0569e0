-- Completed years on 2024-07-26 for every line with a valid birth date in its last field.
WITH t AS (
  SELECT line_id, file_name, line_no, loaded_at,
         CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
  FROM roster_lines
), s AS (
  SELECT line_id, text, string_split(regexp_replace(text, ',+$', ''), ',') AS f
  FROM t
  WHERE split_part(text, ',', 1) NOT IN ('code', chr(65279) || 'code')
)
, a AS (
  SELECT replace(f[2], '"', '') AS name, CASE WHEN regexp_full_match(replace(f[len(f)], '"', ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(replace(f[len(f)], '"', ''), '%Y-%m-%d') AS DATE) END AS b
  FROM s WHERE len(f) >= 2
)
SELECT name, trunc((20240726 - (year(b) * 10000 + month(b) * 100 + day(b))) / 10000.0)::BIGINT AS age FROM a WHERE b IS NOT NULL
