-- uses: expectation_outcomes
SELECT table_name, expectation, count(*) FILTER (violated) AS value, value = 0 AS passed
FROM expectation_outcomes
GROUP BY table_name, expectation
