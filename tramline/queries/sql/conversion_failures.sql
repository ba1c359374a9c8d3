-- uses: clean_matches, clean_players
WITH given AS (
    SELECT row_id,
           winner_seed <> 'nan' AS winner_seed,
           loser_seed <> 'nan' AS loser_seed,
           minutes IS NOT NULL AS match_duration_minutes,
           winner_age IS NOT NULL AS winner_age,
           winner_rank IS NOT NULL AS winner_rank,
           winner_rank_points IS NOT NULL AS winner_rank_points,
           loser_age IS NOT NULL AS loser_age,
           loser_rank IS NOT NULL AS loser_rank,
           loser_rank_points IS NOT NULL AS loser_rank_points,
           w_ace IS NOT NULL AS winner_aces,
           w_df IS NOT NULL AS winner_double_faults,
           w_svpt IS NOT NULL AS winner_service_points,
           w_1stin IS NOT NULL AS winner_first_serves_in,
           w_1stwon IS NOT NULL AS winner_first_serve_points_won,
           w_2ndwon IS NOT NULL AS winner_second_serve_points_won,
           w_svgms IS NOT NULL AS winner_service_games,
           w_bpsaved IS NOT NULL AS winner_break_points_saved,
           w_bpfaced IS NOT NULL AS winner_break_points_faced,
           l_ace IS NOT NULL AS loser_aces,
           l_df IS NOT NULL AS loser_double_faults,
           l_svpt IS NOT NULL AS loser_service_points,
           l_1stin IS NOT NULL AS loser_first_serves_in,
           l_1stwon IS NOT NULL AS loser_first_serve_points_won,
           l_2ndwon IS NOT NULL AS loser_second_serve_points_won,
           l_svgms IS NOT NULL AS loser_service_games,
           l_bpsaved IS NOT NULL AS loser_break_points_saved,
           l_bpfaced IS NOT NULL AS loser_break_points_faced
    FROM matches_raw
), lost AS (
    SELECT row_id, COLUMNS(* EXCLUDE (row_id)) IS NULL FROM clean_matches
), zero_divisors AS (
    SELECT row_id,
           winner_service_points = 0 AND winner_first_serves_in IS NOT NULL
               AS winner_first_serve_percentage,
           winner_first_serves_in = 0 AND winner_first_serve_points_won IS NOT NULL
               AS winner_first_serve_win_percentage,
           winner_service_points = winner_first_serves_in
               AND winner_second_serve_points_won IS NOT NULL AS winner_second_serve_win_percentage,
           loser_service_points = 0 AND loser_first_serves_in IS NOT NULL
               AS loser_first_serve_percentage,
           loser_first_serves_in = 0 AND loser_first_serve_points_won IS NOT NULL
               AS loser_first_serve_win_percentage,
           loser_service_points = loser_first_serves_in
               AND loser_second_serve_points_won IS NOT NULL AS loser_second_serve_win_percentage
    FROM clean_matches
)
SELECT 'matches_clean' AS table_name, row_id AS record_id, name AS column_name,
       'unconvertible' AS problem
FROM (UNPIVOT given ON COLUMNS(* EXCLUDE (row_id)))
JOIN (UNPIVOT lost ON COLUMNS(* EXCLUDE (row_id))) USING (row_id, name, value)
WHERE value
UNION ALL
SELECT 'matches_enriched', row_id, name, 'zero_divisor'
FROM (UNPIVOT zero_divisors ON COLUMNS(* EXCLUDE (row_id)))
WHERE value
UNION ALL
SELECT 'players_clean', r.player_id, 'birthdate', 'unconvertible'
FROM players_raw r JOIN clean_players c ON c.player_id = r.player_id::VARCHAR
WHERE r.birthdate IS NOT NULL AND c.birthdate IS NULL
