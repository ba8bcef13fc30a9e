-- Rows, distinct titles as stored, distinct titles trimmed and lower-cased (null counts as one value).
SELECT CAST((SELECT count(*) FROM job_postings) AS BIGINT) AS n_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT business_title FROM job_postings)) AS BIGINT) AS n_raw,
       CAST((SELECT count(*) FROM (SELECT DISTINCT lower(regexp_replace(business_title, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))
                                   FROM job_postings)) AS BIGINT) AS n_normalised
