-- uses: match_violations, clean_players
SELECT 'matches_clean' AS table_name, expectation, row_id AS record_id, violated
FROM (UNPIVOT match_violations ON COLUMNS(* EXCLUDE (row_id)) INTO NAME expectation VALUE violated)
UNION ALL
SELECT 'players_clean', 'valid_winner_hand', player_id::BIGINT,
       hand NOT IN ('Right', 'Left', 'Unknown')
FROM clean_players
