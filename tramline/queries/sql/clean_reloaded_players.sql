-- uses: reloaded_players AS players_raw, clean_players
SELECT * FROM clean_players
