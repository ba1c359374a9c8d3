-- All 29 metrics per value of `grp`, over a table `grouped_matches` that the caller provides.
SELECT grp,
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
       avg(winner_first_serve_win_percentage) AS winner_first_serve_win_percentage,
       avg(winner_break_points_faced + loser_break_points_faced) AS break_point_frequency,
       avg(winner_break_points_faced + loser_break_points_faced)
           FILTER (match_duration_minutes > 120) AS average_break_points_in_long_matches,
       avg(100 - 100 * (winner_break_points_saved + loser_break_points_saved)
               / (winner_break_points_faced + loser_break_points_faced))
           FILTER (winner_break_points_faced + loser_break_points_faced > 10)
           AS average_clutch_performance,
       avg(winner_break_point_conversion_rate) AS winner_break_point_conversion_rate,
       avg(winner_break_point_save_percentage) AS winner_break_point_save_percentage,
       avg(loser_break_point_save_percentage) AS loser_break_point_save_percentage,
       count(match_id) AS total_matches,
       avg(match_duration_minutes) AS average_match_duration,
       min(match_duration_minutes) AS min_match_duration,
       max(match_duration_minutes) AS max_match_duration,
       avg(winner_service_games + loser_service_games) AS average_games_per_match,
       avg(winner_service_points + loser_service_points) AS average_total_points_per_match,
       avg(winner_aces + loser_aces) FILTER (match_duration_minutes > 120)
           AS average_aces_in_long_matches,
       count(*) FILTER (winner_rank > loser_rank) AS total_upsets,
       100 * count(*) FILTER (winner_rank > loser_rank)
           / nullif(count(winner_rank + loser_rank), 0) AS upset_percentage,
       avg(abs(winner_rank - loser_rank)) AS average_ranking_difference,
       avg(abs(winner_seed - loser_seed)) AS average_seed_difference,
       avg(abs(winner_age - loser_age)) AS average_age_difference,
       count(*) FILTER (winner_age < loser_age) AS matches_with_age_advantage
FROM grouped_matches
GROUP BY grp
