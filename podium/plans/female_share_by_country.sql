-- Share of women among recognised genders per nationality field, trimmed.
WITH t AS (
  SELECT line_id, file_name, line_no, loaded_at,
         CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
  FROM roster_lines
), s AS (
  SELECT line_id, text, string_split(regexp_replace(text, ',+$', ''), ',') AS f
  FROM t
  WHERE split_part(text, ',', 1) NOT IN ('code', chr(65279) || 'code')
)
, g AS (
  SELECT replace(regexp_replace(f[10], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"', '') AS country,
         lower(regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS gender
  FROM s
  WHERE len(f) >= 10 AND f[10] NOT IN ('', '0') AND f[5] <> ''
), c AS (
  SELECT country, count(*) FILTER (WHERE gender = 'female') AS part,
         count(*) FILTER (WHERE gender IN ('male', 'female')) AS total
  FROM g GROUP BY 1
)
SELECT country,
       CASE WHEN total > 0 THEN part * 100.0 / total END::DOUBLE AS female_pct,
       CASE WHEN total > 0
            THEN 'Female: ' || CAST(((part * 20000 + total) // (2 * total)) // 100 AS VARCHAR) || '.'
                 || lpad(CAST(((part * 20000 + total) // (2 * total)) % 100 AS VARCHAR), 2, '0') || '%'
            ELSE 'No athletes' END AS label
FROM c
