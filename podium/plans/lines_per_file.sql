-- Per roster file: rows, distinct line numbers, header and blank rows, first and last load (batch).
WITH t AS (
  SELECT file_name, line_no, loaded_at,
         CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
  FROM roster_lines
), f AS (
  SELECT *, CASE WHEN starts_with(text, '"')
                 THEN replace(regexp_extract(text, '^"((?:[^"]|"")*)"?', 1), '""', '"')
                      || regexp_extract(text, '^"(?:[^"]|"")*"([^,]*)', 1)
                 ELSE split_part(text, ',', 1) END AS first
  FROM t
)
SELECT file_name, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT line_no) AS BIGINT) AS distinct_lines,
       CAST(count(*) FILTER (WHERE first IN ('code', chr(65279) || 'code')) AS BIGINT) AS header_lines,
       CAST(count(*) FILTER (WHERE regexp_full_match(text, ',*')) AS BIGINT) AS blank_lines,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM f GROUP BY file_name
