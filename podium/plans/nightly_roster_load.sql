-- Lines of each sort per roster file; accepted lines are compared with the accepted line of the same athlete before them.
WITH t AS (
  SELECT line_id, file_name, loaded_at,
         CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
  FROM roster_lines
), p AS (
  SELECT *,
         list_transform(
           regexp_extract_all(',' || text, ',("(?:[^"]|"")*"[^,]*|"(?:[^"]|"")*$|[^,]*)', 1),
           lambda x: CASE WHEN starts_with(x, '"')
                     THEN replace(regexp_extract(x, '^"((?:[^"]|"")*)"?', 1), '""', '"')
                          || regexp_extract(x, '^"(?:[^"]|"")*"(.*)$', 1)
                     ELSE x END) AS f,
         regexp_full_match(text, '(?:"(?:[^"]|"")*"[^,]*|[^,"][^,]*|)(?:,(?:"(?:[^"]|"")*"[^,]*|[^,"][^,]*|))*') AS closed,
         regexp_full_match(text, ',*') AS blank
  FROM t
), r AS (
  SELECT *, coalesce(f[1], '') IN ('code', chr(65279) || 'code') AS header,
    CASE WHEN blank THEN 'blank'
         WHEN NOT closed THEN 'unclosed_quote'
         WHEN len(f) < 17 THEN 'short'
         WHEN NOT regexp_full_match(f[1], '[0-9]+') THEN 'bad_code'
         WHEN f[13] <> '' AND (CASE WHEN regexp_full_match(trim(f[13], ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f[13], ' ') AS DOUBLE) END) IS NULL THEN 'bad_height'
         WHEN f[14] <> '' AND (CASE WHEN regexp_full_match(trim(f[14], ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f[14], ' ') AS DOUBLE) END) IS NULL THEN 'bad_weight'
         WHEN NOT regexp_full_match(f[17], '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR try_strptime(f[17], '%Y-%m-%d') IS NULL THEN 'bad_birth_date'
    END IS NOT NULL AS fails
  FROM p
), a AS (
  SELECT line_id, row_number() OVER w AS place, lag(text) OVER w IS DISTINCT FROM text AS differs
  FROM r WHERE NOT header AND NOT fails
  WINDOW w AS (PARTITION BY ltrim(f[1], '0') ORDER BY loaded_at, line_id)
)
SELECT file_name, count(*) AS lines,
       count(*) FILTER (header) AS header_lines,
       count(*) FILTER (NOT header AND fails) AS rejected_lines,
       count(*) FILTER (place = 1) AS new_athletes,
       count(*) FILTER (place > 1 AND differs) AS changed_lines,
       count(*) FILTER (place > 1 AND NOT differs) AS unchanged_lines
FROM r LEFT JOIN a USING (line_id) GROUP BY file_name
