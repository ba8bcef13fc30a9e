-- Fifteen titles (as stored) with the most open positions, ties by title.
SELECT CAST(row_number() OVER (ORDER BY positions DESC, business_title) AS INTEGER) AS rank, business_title, positions
FROM (SELECT business_title, CAST(coalesce(sum(CASE WHEN regexp_full_match(trim(num_positions), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(trunc(CAST(trim(num_positions) AS DECIMAL(38,10))) AS INTEGER) END), 0) AS BIGINT) AS positions
      FROM job_postings WHERE business_title IS NOT NULL GROUP BY business_title) g
ORDER BY positions DESC, business_title LIMIT 15
