-- Per machine, distinct readings by trimmed lower-cased status: ok, warn, error (anything else), missing; distinct error codes.
WITH r AS (SELECT DISTINCT reading_id, machine_id, status, lower(trim(status)) AS norm FROM washer_readings),
c AS (SELECT *, CASE WHEN norm IS NOT NULL AND norm NOT IN ('ok', 'warn')
                     THEN regexp_extract(trim(status), '^(\S+)', 1) END AS code FROM r)
SELECT machine_id, CAST(count(*) AS BIGINT) AS n,
       CAST(count(*) FILTER (WHERE norm = 'ok') AS BIGINT) AS n_ok,
       CAST(count(*) FILTER (WHERE norm = 'warn') AS BIGINT) AS n_warn,
       CAST(count(code) AS BIGINT) AS n_error,
       CAST(count(*) FILTER (WHERE norm IS NULL) AS BIGINT) AS n_missing,
       CAST(count(DISTINCT code) AS BIGINT) AS n_error_codes
FROM c GROUP BY machine_id
