SELECT table_name, key::VARCHAR AS key_value, count(*) AS row_count
FROM (
    SELECT 'matches_enriched' AS table_name, match_num AS key FROM matches_raw
    UNION ALL
    SELECT 'players_clean', player_id FROM players_raw
)
WHERE key IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
