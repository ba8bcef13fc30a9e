-- One row per job: the last updated posting, then the smaller posting type, with only missing full-time flags filled in.
WITH n AS (SELECT DISTINCT job_id, posting_type, posting_updated, agency, business_title, full_time_part_time, salary_frequency,
                  CASE WHEN regexp_full_match(trim(num_positions), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(trunc(CAST(trim(num_positions) AS DECIMAL(38,10))) AS INTEGER) END AS num_positions,
                  CASE WHEN regexp_full_match(trim(salary_range_from), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(trunc(CAST(trim(salary_range_from) AS DECIMAL(38,10))) AS INTEGER) END AS salary_range_from,
                  CASE WHEN regexp_full_match(trim(salary_range_to), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(trunc(CAST(trim(salary_range_to) AS DECIMAL(38,10))) AS INTEGER) END AS salary_range_to
           FROM job_postings),
     r AS (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY posting_updated DESC NULLS LAST, posting_type) AS place,
                  list(posting_type) OVER (PARTITION BY job_id) AS types
           FROM n)
SELECT job_id, list_sort(list_distinct(types)) AS posting_types, posting_updated, agency, business_title, num_positions,
       coalesce(full_time_part_time, CASE WHEN salary_range_from > 2000 THEN 'F' WHEN salary_range_from < 2000 THEN 'P' END) AS full_time_part_time,
       salary_range_from, salary_range_to, salary_frequency
FROM r WHERE place = 1
