-- Lines per loading hour (UTC) and delegation folder of the file name.
SELECT date_trunc('hour', loaded_at) AS hour_start,
       CASE WHEN regexp_matches(file_name, 'incoming/[^/]*/') THEN regexp_extract(file_name, 'incoming/([^/]*)/', 1) END AS delegation,
       CAST(count(*) AS BIGINT) AS lines
FROM roster_lines GROUP BY 1, 2
