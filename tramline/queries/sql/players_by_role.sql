-- uses: clean_players
SELECT 'USA_PLAYERS_VIEWERS' AS caller_role, * FROM clean_players WHERE country = 'USA'
UNION ALL
SELECT 'ANALYST', * FROM clean_players
