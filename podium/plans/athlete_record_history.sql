-- Runs of equal successive lines per athlete code, with the period in which each was current.
WITH t AS (
  SELECT line_id, loaded_at,
         CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line
  FROM roster_lines
), f AS (
  SELECT *, regexp_extract(line, '^("(?:[^"]|"")*"[^,]*|[^,]*)', 1) AS raw FROM t
), c AS (
  SELECT TRY_CAST(CASE WHEN starts_with(raw, '"') THEN regexp_extract(raw, '^"([^"]*)"(.*)$', 1) || regexp_extract(raw, '^"([^"]*)"(.*)$', 2)
                       ELSE raw END AS VARCHAR) AS digits, line_id, loaded_at, line
  FROM f
), k AS (
  SELECT TRY_CAST(digits AS BIGINT) AS code, line_id, loaded_at, line FROM c WHERE regexp_full_match(digits, '[0-9]+')
), p AS (
  SELECT *, lag(line) OVER w IS DISTINCT FROM line AS opens FROM k WHERE code IS NOT NULL
  WINDOW w AS (PARTITION BY code ORDER BY loaded_at, line_id)
), v AS (
  SELECT *, sum(CASE WHEN opens THEN 1 ELSE 0 END) OVER (PARTITION BY code ORDER BY loaded_at, line_id) AS version FROM p
), g AS (
  SELECT code, CAST(version AS BIGINT) AS version, any_value(line) AS line, min(loaded_at) AS valid_from, count(*) AS deliveries
  FROM v GROUP BY ALL
)
SELECT code, version, line, valid_from, lead(valid_from) OVER (PARTITION BY code ORDER BY version) AS valid_to, deliveries FROM g
