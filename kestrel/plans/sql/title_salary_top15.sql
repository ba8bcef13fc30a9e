-- Fifteen titles (as stored) with the highest mean upper salary, nulls last, ties by title.
SELECT CAST(row_number() OVER (ORDER BY mean_salary_to DESC NULLS LAST, business_title) AS INTEGER) AS rank,
       business_title, mean_salary_to
FROM (SELECT business_title, avg(CASE WHEN regexp_full_match(trim(salary_range_to), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(trunc(CAST(trim(salary_range_to) AS DECIMAL(38,10))) AS INTEGER) END) AS mean_salary_to
      FROM job_postings WHERE business_title IS NOT NULL GROUP BY business_title) g
ORDER BY mean_salary_to DESC NULLS LAST, business_title LIMIT 15
