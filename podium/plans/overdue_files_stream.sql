-- Announced files without a line loaded within 24 hours of delivery.
SELECT f.file_name, f.delegation_code, f.delivered_at, l.first_loaded_at
FROM roster_files f
LEFT JOIN (SELECT file_name, min(loaded_at) AS first_loaded_at FROM roster_lines GROUP BY file_name) l USING (file_name)
WHERE l.first_loaded_at IS NULL OR l.first_loaded_at > f.delivered_at + INTERVAL 24 HOUR
