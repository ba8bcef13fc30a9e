-- Test when the seeded MD5 hash of job_id is below 0.2; the last 10% of the rest (by job, type) validate.
WITH d AS (SELECT DISTINCT job_id, posting_type, ('0x' || substr(md5('42:' || CAST(job_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 AS h FROM job_postings),
r AS (SELECT *, row_number() OVER (ORDER BY job_id, posting_type) - 1 AS i, count(*) OVER () AS t FROM d WHERE h >= 0.2)
SELECT job_id, posting_type, h, CASE WHEN i >= floor(0.9 * t) THEN 'valid' ELSE 'train' END AS split FROM r
UNION ALL
SELECT job_id, posting_type, h, 'test' AS split FROM d WHERE h < 0.2
