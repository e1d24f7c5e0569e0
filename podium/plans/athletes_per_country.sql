-- Roster lines per country: field 7 of the plain comma split, quotes removed.
WITH t AS (
  SELECT line_id, file_name, line_no, loaded_at,
         CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
  FROM roster_lines
), s AS (
  SELECT line_id, text, string_split(regexp_replace(text, ',+$', ''), ',') AS f
  FROM t
  WHERE split_part(text, ',', 1) NOT IN ('code', chr(65279) || 'code')
)
SELECT replace(f[8], '"', '') AS country, CAST(count(*) AS BIGINT) AS athletes
FROM s
WHERE len(f) >= 8 AND replace(f[8], '"', '') <> ''
GROUP BY 1
