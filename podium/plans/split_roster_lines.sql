-- Named fields of the plain comma split; '' where a line is too short.
WITH t AS (
  SELECT line_id, file_name, line_no, loaded_at,
         CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
  FROM roster_lines
), s AS (
  SELECT line_id, text, string_split(regexp_replace(text, ',+$', ''), ',') AS f
  FROM t
  WHERE split_part(text, ',', 1) NOT IN ('code', chr(65279) || 'code')
)
SELECT line_id, CAST(len(f) AS INTEGER) AS n_fields,
       coalesce(f[1], '') AS code, coalesce(f[2], '') AS name, coalesce(f[3], '') AS name_short,
       coalesce(f[5], '') AS gender, coalesce(f[8], '') AS country, coalesce(f[10], '') AS nationality,
       coalesce(f[13], '') AS height, coalesce(f[14], '') AS weight,
       CASE WHEN len(f) >= 2 THEN f[len(f)] ELSE '' END AS birth_date
FROM s
