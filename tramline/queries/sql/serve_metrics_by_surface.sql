-- uses: match_percentages
SELECT tournament_surface,
       avg(winner_aces + loser_aces) AS average_aces_per_match,
       sum(winner_aces + loser_aces)::BIGINT AS total_aces,
       avg(winner_double_faults + loser_double_faults) AS average_double_faults_per_match,
       sum(winner_service_points + loser_service_points)::BIGINT AS total_service_points,
       avg((winner_service_points + loser_service_points)
           / nullif(winner_service_games + loser_service_games, 0))
           AS average_points_per_service_game,
       avg(winner_first_serve_percentage + loser_first_serve_percentage) / 2
           AS average_first_serve_percentage,
       avg(winner_first_serve_win_percentage + loser_first_serve_win_percentage) / 2
           AS average_first_serve_win_percentage,
       avg(winner_second_serve_win_percentage + loser_second_serve_win_percentage) / 2
           AS average_second_serve_win_percentage,
       avg(winner_first_serve_percentage) AS winner_first_serve_percentage,
       avg(winner_first_serve_win_percentage) AS winner_first_serve_win_percentage
FROM match_percentages
GROUP BY ALL
