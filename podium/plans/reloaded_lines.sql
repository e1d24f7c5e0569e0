-- Lines loaded at least twice (same file and line number) with the delay since delivery.
WITH p AS (
  SELECT file_name, line_no, count(*) AS loads, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
  FROM roster_lines GROUP BY 1, 2 HAVING count(*) >= 2
)
SELECT p.file_name, p.line_no, CAST(p.loads AS BIGINT) AS loads, p.first_loaded_at, p.last_loaded_at, f.delivered_at,
       (epoch_us(p.last_loaded_at) - epoch_us(f.delivered_at)) / 3.6e9 AS delay_hours
FROM p LEFT JOIN roster_files f ON p.file_name = f.file_name
