-- uses: clean_matches
SELECT row_id,
       tournament_id IS NULL AS no_null_tournament_id,
       match_id IS NULL AS no_null_match_id,
       winner_id IS NULL AS no_null_winner_id,
       loser_id IS NULL AS no_null_loser_id,
       coalesce(match_round NOT IN ('R16', 'R32', 'F', 'SF', 'QF'), false) AS valid_round,
       coalesce(year(match_date) < 1950, true) AS valid_dates,
       coalesce(winner_first_serve_points_won > winner_first_serves_in
                OR loser_first_serve_points_won > loser_first_serves_in, false)
           AS no_invalid_first_serve,
       coalesce(winner_break_points_saved > winner_break_points_faced
                OR loser_break_points_saved > loser_break_points_faced, false)
           AS no_invalid_break_points
FROM clean_matches
