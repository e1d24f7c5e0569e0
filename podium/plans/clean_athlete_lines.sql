-- Lines that pass every quarantine check, as named CSV fields.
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
SELECT line_id, file_name, line_no, f[1] AS code, f[2] AS name, f[3] AS name_short, f[4] AS name_tv, f[5] AS gender, f[6] AS function, f[7] AS country_code, f[8] AS country, f[9] AS country_full, f[10] AS nationality, f[11] AS nationality_full, f[12] AS nationality_code, f[13] AS height, f[14] AS weight, f[15] AS disciplines, f[16] AS events, f[17] AS birth_date
FROM c
WHERE (CASE WHEN blank THEN 'blank'
         WHEN NOT closed THEN 'unclosed_quote'
         WHEN len(f) < 17 THEN 'short'
         WHEN NOT regexp_full_match(f[1], '[0-9]+') THEN 'bad_code'
         WHEN f[13] <> '' AND (CASE WHEN regexp_full_match(trim(f[13], ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f[13], ' ') AS DOUBLE) END) IS NULL THEN 'bad_height'
         WHEN f[14] <> '' AND (CASE WHEN regexp_full_match(trim(f[14], ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f[14], ' ') AS DOUBLE) END) IS NULL THEN 'bad_weight'
         WHEN NOT regexp_full_match(f[17], '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR try_strptime(f[17], '%Y-%m-%d') IS NULL THEN 'bad_birth_date'
    END) IS NULL
