-- Per agency over distinct postings: count, open positions and mean upper salary of annual postings.
WITH d AS (SELECT * FROM job_postings QUALIFY row_number() OVER (PARTITION BY job_id, posting_type) = 1)
SELECT agency, CAST(count(*) AS BIGINT) AS n_postings,
       CAST(coalesce(sum(CASE WHEN regexp_full_match(trim(num_positions), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(trunc(CAST(trim(num_positions) AS DECIMAL(38,10))) AS INTEGER) END), 0) AS BIGINT) AS positions,
       avg(CASE WHEN salary_frequency = 'Annual' THEN CASE WHEN regexp_full_match(trim(salary_range_to), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(trunc(CAST(trim(salary_range_to) AS DECIMAL(38,10))) AS INTEGER) END END) AS mean_annual_salary_to
FROM d GROUP BY agency
