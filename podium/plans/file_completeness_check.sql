-- Announced and received files with their line counts and status.
WITH r AS (SELECT file_name, count(DISTINCT line_no) AS n FROM roster_lines GROUP BY 1),
j AS (
  SELECT coalesce(m.file_name, r.file_name) AS file_name, m.delegation_code, m.declared_lines,
         coalesce(r.n, 0) AS received, m.file_name IS NOT NULL AS announced
  FROM roster_files m FULL OUTER JOIN r ON m.file_name = r.file_name
)
SELECT file_name, delegation_code, CAST(declared_lines AS INTEGER) AS declared_lines,
       CAST(received AS BIGINT) AS received_lines,
       CASE WHEN NOT announced THEN 'unannounced' WHEN received = 0 THEN 'missing'
            WHEN declared_lines IS NULL THEN 'undeclared' WHEN declared_lines <> received THEN 'mismatch'
            ELSE 'ok' END AS status
FROM j
