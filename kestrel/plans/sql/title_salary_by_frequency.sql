-- Mean lower and upper salary per title (as stored) and salary frequency over distinct postings.
WITH d AS (SELECT * FROM job_postings QUALIFY row_number() OVER (PARTITION BY job_id, posting_type) = 1)
SELECT business_title, salary_frequency, CAST(count(*) AS BIGINT) AS n_postings,
       avg(CASE WHEN regexp_full_match(trim(salary_range_from), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(trunc(CAST(trim(salary_range_from) AS DECIMAL(38,10))) AS INTEGER) END) AS mean_salary_from,
       avg(CASE WHEN regexp_full_match(trim(salary_range_to), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(trunc(CAST(trim(salary_range_to) AS DECIMAL(38,10))) AS INTEGER) END) AS mean_salary_to
FROM d WHERE business_title IS NOT NULL
GROUP BY business_title, salary_frequency
