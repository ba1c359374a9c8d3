-- uses: clean_matches
SELECT match_round, tournament_best_of_sets,
       count(match_id) AS total_matches,
       avg(match_duration_minutes) AS average_match_duration,
       min(match_duration_minutes) AS min_match_duration,
       max(match_duration_minutes) AS max_match_duration,
       avg(winner_service_games + loser_service_games) AS average_games_per_match,
       avg(winner_service_points + loser_service_points) AS average_total_points_per_match,
       avg(winner_aces + loser_aces) FILTER (match_duration_minutes > 120)
           AS average_aces_in_long_matches
FROM clean_matches
GROUP BY ALL
