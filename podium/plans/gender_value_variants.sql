-- Stored gender spellings and how they are read.
SELECT gender AS raw_value, CAST(count(*) AS BIGINT) AS athletes,
       CASE WHEN lower(regexp_replace(gender, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) IN ('male', 'female') THEN lower(regexp_replace(gender, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) ELSE 'unrecognised' END AS reading,
       lower(gender) IN ('male', 'female') AS untrimmed_ok
FROM athletes GROUP BY gender
