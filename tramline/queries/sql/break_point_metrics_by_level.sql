-- uses: match_percentages
SELECT tournament_level,
       avg(winner_break_points_faced + loser_break_points_faced) AS break_point_frequency,
       avg(winner_break_points_faced + loser_break_points_faced)
           FILTER (match_duration_minutes > 120) AS average_break_points_in_long_matches,
       avg(100 - 100 * (winner_break_points_saved + loser_break_points_saved)
               / (winner_break_points_faced + loser_break_points_faced))
           FILTER (winner_break_points_faced + loser_break_points_faced > 10)
           AS average_clutch_performance,
       avg(winner_break_point_conversion_rate) AS winner_break_point_conversion_rate,
       avg(winner_break_point_save_percentage) AS winner_break_point_save_percentage,
       avg(loser_break_point_save_percentage) AS loser_break_point_save_percentage
FROM match_percentages
GROUP BY ALL
