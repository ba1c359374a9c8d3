-- uses: clean_matches, clean_players, match_data
WITH matches AS (
    SELECT to_json(struct_pack(*COLUMNS(* EXCLUDE (row_id, match_data))))::VARCHAR AS content,
           match_data IS NOT NULL AS has_summary
    FROM (SELECT c.*, m.match_data FROM clean_matches c JOIN match_data m USING (row_id))
)
SELECT table_name, content, any_value(has_summary) AS has_summary, count(*) AS copies
FROM (
    SELECT unnest(['matches_clean', 'matches_enriched']) AS table_name, * FROM matches
    UNION ALL SELECT 'search_index', * FROM matches WHERE has_summary
    UNION ALL SELECT 'players_clean', to_json(p)::VARCHAR, false FROM clean_players p
)
GROUP BY ALL
