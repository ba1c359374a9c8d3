SELECT * FROM players_reload
