-- uses: match_data
SELECT unnest(['matches_clean', 'matches_enriched']) AS table_name, row_id AS id FROM matches_raw
UNION ALL SELECT 'players_clean', player_id FROM players_raw
UNION ALL SELECT 'search_index', row_id FROM match_data m WHERE m.match_data IS NOT NULL
