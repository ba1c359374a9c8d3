-- uses: stored_rows AS earlier, changed_matches AS matches_raw, reloaded_players AS players_raw, stored_rows AS later, quality_report
SELECT table_name, count(e) AS rows_before, count(*) FILTER (e IS NULL) AS rows_added,
       count(*) FILTER (l IS NULL) AS rows_removed, count(l) AS rows_after,
       (SELECT count(*) FROM quality_report q WHERE q.table_name = s.table_name AND NOT passed)
           AS failed_expectations
FROM (
    SELECT table_name, earlier.id AS e, later.id AS l
    FROM earlier FULL JOIN later USING (table_name, id)
) s
GROUP BY table_name
