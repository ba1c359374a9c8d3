-- uses: expectation_outcomes
SELECT table_name, expectation, record_id FROM expectation_outcomes WHERE violated
