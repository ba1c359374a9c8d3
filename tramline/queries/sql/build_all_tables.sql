-- uses: stored_rows, quality_report
SELECT table_name, count(*) AS row_count,
       (SELECT count(*) FROM quality_report q WHERE q.table_name = s.table_name AND NOT passed)
           AS failed_expectations
FROM stored_rows s
GROUP BY table_name
UNION ALL
SELECT 'quality_results', count(*), 0 FROM quality_report
