-- Stretches of loading per delegation without a pause of more than 30 minutes.
WITH d AS (
  SELECT CASE WHEN regexp_matches(file_name, 'incoming/[^/]*/') THEN regexp_extract(file_name, 'incoming/([^/]*)/', 1) END AS delegation,
         file_name, loaded_at, line_id
  FROM roster_lines
), o AS (
  SELECT *, CASE WHEN loaded_at - lag(loaded_at) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
  FROM d WINDOW w AS (PARTITION BY delegation ORDER BY loaded_at, line_id)
), b AS (
  SELECT *, sum(opens) OVER (PARTITION BY delegation ORDER BY loaded_at, line_id) AS burst FROM o
)
SELECT delegation, min(loaded_at) AS started_at, max(loaded_at) AS ended_at, count(*) AS lines, count(DISTINCT file_name) AS files
FROM b GROUP BY delegation, burst
