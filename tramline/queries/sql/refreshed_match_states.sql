-- uses: clean_matches, merge_match_changes, changed_match_percentages
SELECT row_id,
       CASE WHEN row_id NOT IN (SELECT row_id FROM clean_matches) THEN 'added'
            WHEN row_id IN (SELECT row_id
                            FROM (FROM clean_matches INTERSECT FROM merge_match_changes))
            THEN 'kept' ELSE 'changed' END AS row_state,
       * EXCLUDE (row_id)
FROM changed_match_percentages
