-- Codes with at least two distinct trimmed (height, weight) pairs.
WITH t AS (
  SELECT line_id, file_name, line_no, loaded_at,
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
), c AS (
  SELECT * FROM p WHERE coalesce(f[1], '') NOT IN ('code', chr(65279) || 'code')
)
, k AS (SELECT CAST(f[1] AS BIGINT) AS code, trim(f[13], ' ') AS ht, trim(f[14], ' ') AS wt,
               CASE WHEN regexp_full_match(trim(f[13], ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f[13], ' ') AS DOUBLE) END AS h
        FROM c WHERE len(f) >= 17 AND regexp_full_match(f[1], '[0-9]+'))
SELECT code, CAST(count(DISTINCT (ht, wt)) AS BIGINT) AS versions, CAST(count(*) AS BIGINT) AS lines,
       min(h) FILTER (WHERE h > 0) AS min_height, max(h) FILTER (WHERE h > 0) AS max_height
FROM k GROUP BY code HAVING count(DISTINCT (ht, wt)) >= 2
