-- Codes used in lines or files that the delegation list lacks.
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
, lc AS (SELECT trim(f[7], ' ') AS code, count(*) AS n FROM c
         WHERE f[7] IS NOT NULL AND trim(f[7], ' ') <> '' GROUP BY 1),
fc AS (SELECT trim(delegation_code, ' ') AS code, count(*) AS n FROM roster_files
       WHERE delegation_code IS NOT NULL AND trim(delegation_code, ' ') <> '' GROUP BY 1)
SELECT coalesce(lc.code, fc.code) AS delegation_code, CAST(coalesce(lc.n, 0) AS BIGINT) AS lines,
       CAST(coalesce(fc.n, 0) AS BIGINT) AS files
FROM lc FULL OUTER JOIN fc ON lc.code = fc.code
WHERE coalesce(lc.code, fc.code) NOT IN (SELECT delegation_code FROM delegations WHERE delegation_code IS NOT NULL)
