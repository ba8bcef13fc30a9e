-- Pearson correlations among the lower salary and the word counts (-1 for null text) of requirements and skills.
WITH t AS (
  SELECT CAST(CASE WHEN regexp_full_match(trim(salary_range_from), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(trunc(CAST(trim(salary_range_from) AS DECIMAL(38,10))) AS INTEGER) END AS DOUBLE) AS salary,
         CAST(coalesce(len(string_split(minimum_qual_requirements, ' ')), -1) AS DOUBLE) AS qual_words,
         CAST(coalesce(len(string_split(preferred_skills, ' ')), -1) AS DOUBLE) AS skill_words
  FROM job_postings WHERE CASE WHEN regexp_full_match(trim(salary_range_from), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(trunc(CAST(trim(salary_range_from) AS DECIMAL(38,10))) AS INTEGER) END IS NOT NULL
)
SELECT 'salary' AS col_a, 'salary' AS col_b, CASE WHEN count(*) >= 2 AND min(salary) < max(salary) AND min(salary) < max(salary) THEN covar_pop(salary, salary) / (stddev_pop(salary) * stddev_pop(salary)) END AS correlation FROM t
UNION ALL
SELECT 'salary' AS col_a, 'qual_words' AS col_b, CASE WHEN count(*) >= 2 AND min(salary) < max(salary) AND min(qual_words) < max(qual_words) THEN covar_pop(salary, qual_words) / (stddev_pop(salary) * stddev_pop(qual_words)) END AS correlation FROM t
UNION ALL
SELECT 'salary' AS col_a, 'skill_words' AS col_b, CASE WHEN count(*) >= 2 AND min(salary) < max(salary) AND min(skill_words) < max(skill_words) THEN covar_pop(salary, skill_words) / (stddev_pop(salary) * stddev_pop(skill_words)) END AS correlation FROM t
UNION ALL
SELECT 'qual_words' AS col_a, 'salary' AS col_b, CASE WHEN count(*) >= 2 AND min(qual_words) < max(qual_words) AND min(salary) < max(salary) THEN covar_pop(qual_words, salary) / (stddev_pop(qual_words) * stddev_pop(salary)) END AS correlation FROM t
UNION ALL
SELECT 'qual_words' AS col_a, 'qual_words' AS col_b, CASE WHEN count(*) >= 2 AND min(qual_words) < max(qual_words) AND min(qual_words) < max(qual_words) THEN covar_pop(qual_words, qual_words) / (stddev_pop(qual_words) * stddev_pop(qual_words)) END AS correlation FROM t
UNION ALL
SELECT 'qual_words' AS col_a, 'skill_words' AS col_b, CASE WHEN count(*) >= 2 AND min(qual_words) < max(qual_words) AND min(skill_words) < max(skill_words) THEN covar_pop(qual_words, skill_words) / (stddev_pop(qual_words) * stddev_pop(skill_words)) END AS correlation FROM t
UNION ALL
SELECT 'skill_words' AS col_a, 'salary' AS col_b, CASE WHEN count(*) >= 2 AND min(skill_words) < max(skill_words) AND min(salary) < max(salary) THEN covar_pop(skill_words, salary) / (stddev_pop(skill_words) * stddev_pop(salary)) END AS correlation FROM t
UNION ALL
SELECT 'skill_words' AS col_a, 'qual_words' AS col_b, CASE WHEN count(*) >= 2 AND min(skill_words) < max(skill_words) AND min(qual_words) < max(qual_words) THEN covar_pop(skill_words, qual_words) / (stddev_pop(skill_words) * stddev_pop(qual_words)) END AS correlation FROM t
UNION ALL
SELECT 'skill_words' AS col_a, 'skill_words' AS col_b, CASE WHEN count(*) >= 2 AND min(skill_words) < max(skill_words) AND min(skill_words) < max(skill_words) THEN covar_pop(skill_words, skill_words) / (stddev_pop(skill_words) * stddev_pop(skill_words)) END AS correlation FROM t
