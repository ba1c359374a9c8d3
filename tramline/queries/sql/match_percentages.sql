-- uses: clean_matches
SELECT *,
       winner_first_serves_in / nullif(winner_service_points, 0) * 100
           AS winner_first_serve_percentage,
       winner_first_serve_points_won / nullif(winner_first_serves_in, 0) * 100
           AS winner_first_serve_win_percentage,
       winner_second_serve_points_won
           / nullif(winner_service_points - winner_first_serves_in, 0) * 100
           AS winner_second_serve_win_percentage,
       loser_first_serves_in / nullif(loser_service_points, 0) * 100
           AS loser_first_serve_percentage,
       loser_first_serve_points_won / nullif(loser_first_serves_in, 0) * 100
           AS loser_first_serve_win_percentage,
       loser_second_serve_points_won
           / nullif(loser_service_points - loser_first_serves_in, 0) * 100
           AS loser_second_serve_win_percentage,
       (loser_break_points_faced - loser_break_points_saved)
           / nullif(greatest(loser_break_points_faced, 0), 0) * 100
           AS winner_break_point_conversion_rate,
       (winner_break_points_faced - winner_break_points_saved)
           / nullif(greatest(winner_break_points_faced, 0), 0) * 100
           AS loser_break_point_conversion_rate,
       winner_break_points_saved / nullif(greatest(winner_break_points_faced, 0), 0) * 100
           AS winner_break_point_save_percentage,
       loser_break_points_saved / nullif(greatest(loser_break_points_faced, 0), 0) * 100
           AS loser_break_point_save_percentage
FROM clean_matches
