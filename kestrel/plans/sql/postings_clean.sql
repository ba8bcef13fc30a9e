-- Cleaned postings: integer casts that truncate, full-time flag from the lower salary, texts split at spaces.
SELECT job_id, posting_type, agency,
       CASE WHEN regexp_full_match(trim(num_positions), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(trunc(CAST(trim(num_positions) AS DECIMAL(38,10))) AS INTEGER) END AS num_positions,
       business_title, job_category,
       CASE WHEN CASE WHEN regexp_full_match(trim(salary_range_from), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(trunc(CAST(trim(salary_range_from) AS DECIMAL(38,10))) AS INTEGER) END > 2000 THEN 'F'
            WHEN CASE WHEN regexp_full_match(trim(salary_range_from), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(trunc(CAST(trim(salary_range_from) AS DECIMAL(38,10))) AS INTEGER) END < 2000 THEN 'P'
            ELSE full_time_part_time END AS full_time_part_time,
       CASE WHEN regexp_full_match(trim(salary_range_from), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(trunc(CAST(trim(salary_range_from) AS DECIMAL(38,10))) AS INTEGER) END AS salary_range_from,
       CASE WHEN regexp_full_match(trim(salary_range_to), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(trunc(CAST(trim(salary_range_to) AS DECIMAL(38,10))) AS INTEGER) END AS salary_range_to,
       job_description,
       string_split(minimum_qual_requirements, ' ') AS minimum_qual_requirements,
       string_split(preferred_skills, ' ') AS preferred_skills,
       additional_information
FROM job_postings
