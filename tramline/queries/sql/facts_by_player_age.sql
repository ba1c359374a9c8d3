-- uses: clean_matches, player_profiles
SELECT player_age AS winner_player_age, count(match_id) AS total_matches,
       min(winner_rank) AS min_winner_rank, max(winner_aces) AS max_winner_aces,
       avg(match_duration_minutes) AS avg_match_duration_minutes
FROM clean_matches LEFT JOIN player_profiles ON winner_id = player_id
GROUP BY player_age
