-- Named CSV fields of every complete, non-blank, non-header line.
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
SELECT line_id, CAST(len(f) AS INTEGER) AS n_fields, f[1] AS code, f[2] AS name, f[3] AS name_short,
       f[5] AS gender, f[8] AS country, f[10] AS nationality, f[13] AS height, f[14] AS weight,
       f[15] AS disciplines, f[16] AS events, f[17] AS birth_date
FROM c WHERE closed AND NOT blank
