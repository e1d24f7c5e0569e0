-- The latest acceptable line of every athlete at the end of each day, counted per delegation.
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
  SELECT TRY_CAST(f[1] AS BIGINT) AS code, line_id, loaded_at, trim(f[7], ' ') AS delegation,
         CASE WHEN trim(f[13], ' ') <> '' THEN CAST(trim(f[13], ' ') AS DOUBLE) END AS h,
         CASE WHEN trim(f[14], ' ') <> '' THEN CAST(trim(f[14], ' ') AS DOUBLE) END AS w
  FROM r WHERE NOT header AND NOT fails
), d AS (
  SELECT CAST(unnest(generate_series(CAST(min(loaded_at) AS DATE), CAST(max(loaded_at) AS DATE), INTERVAL 1 DAY)) AS DATE) AS day
  FROM a WHERE code IS NOT NULL
), s AS (
  SELECT day, max_by({'delegation': delegation, 'h': h, 'w': w}, {'at': loaded_at, 'id': line_id}) AS line
  FROM d JOIN a ON CAST(loaded_at AS DATE) <= day WHERE code IS NOT NULL GROUP BY day, code
)
SELECT day, line.delegation AS delegation, count(*) AS athletes, count(*) FILTER (line.h > 0 AND line.w > 0) AS measured,
       avg(line.h) FILTER (line.h > 0) AS mean_height
FROM s GROUP BY ALL
