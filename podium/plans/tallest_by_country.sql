-- Tallest line per country; any numeric height; ties to the smallest name.
WITH t AS (
  SELECT line_id, file_name, line_no, loaded_at,
         CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
  FROM roster_lines
), s AS (
  SELECT line_id, text, string_split(regexp_replace(text, ',+$', ''), ',') AS f
  FROM t
  WHERE split_part(text, ',', 1) NOT IN ('code', chr(65279) || 'code')
)
, c AS (
  SELECT replace(f[8], '"', '') AS country, CASE WHEN regexp_full_match(trim(f[13], ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f[13], ' ') AS DOUBLE) END AS h, f[2] AS name
  FROM s WHERE len(f) >= 13 AND f[2] <> ''
)
SELECT country, h AS max_height, name
FROM (SELECT *, row_number() OVER (PARTITION BY country ORDER BY h DESC, name COLLATE "binary" ASC) AS rn
      FROM c WHERE h IS NOT NULL)
WHERE rn = 1
