SELECT row_id, tourney_id AS tournament_id, tourney_name AS tournament_name,
       coalesce(levels[tourney_level], tourney_level) AS tournament_level,
       draw_size AS tournament_draw_size, league AS tournament_league,
       best_of AS tournament_best_of_sets, surface AS tournament_surface,
       match_num::VARCHAR AS match_id, round AS match_round, tourney_date AS match_date,
       try_cast(round(minutes) AS BIGINT) AS match_duration_minutes,
       winner_id::VARCHAR AS winner_id,
       CASE WHEN regexp_full_match(winner_seed, ' *-?[0-9]+(\.[0-9]+)? *')
            THEN try_cast(try_cast(winner_seed AS DECIMAL(38, 0)) AS BIGINT) END AS winner_seed,
       coalesce(entries[winner_entry], 'Draw') AS winner_entry,
       CASE WHEN isfinite(winner_age) THEN winner_age END AS winner_age,
       try_cast(round(winner_rank) AS BIGINT) AS winner_rank,
       try_cast(round(winner_rank_points) AS BIGINT) AS winner_rank_points,
       loser_id::VARCHAR AS loser_id,
       CASE WHEN regexp_full_match(loser_seed, ' *-?[0-9]+(\.[0-9]+)? *')
            THEN try_cast(try_cast(loser_seed AS DECIMAL(38, 0)) AS BIGINT) END AS loser_seed,
       coalesce(entries[loser_entry], nullif(loser_entry, 'nan')) AS loser_entry,
       CASE WHEN isfinite(loser_age) THEN loser_age END AS loser_age,
       try_cast(round(loser_rank) AS BIGINT) AS loser_rank,
       try_cast(round(loser_rank_points) AS BIGINT) AS loser_rank_points,
       score AS match_score,
       try_cast(round(w_ace) AS BIGINT) AS winner_aces,
       try_cast(round(w_df) AS BIGINT) AS winner_double_faults,
       try_cast(round(w_svpt) AS BIGINT) AS winner_service_points,
       try_cast(round(w_1stin) AS BIGINT) AS winner_first_serves_in,
       try_cast(round(w_1stwon) AS BIGINT) AS winner_first_serve_points_won,
       try_cast(round(w_2ndwon) AS BIGINT) AS winner_second_serve_points_won,
       try_cast(round(w_svgms) AS BIGINT) AS winner_service_games,
       try_cast(round(w_bpsaved) AS BIGINT) AS winner_break_points_saved,
       try_cast(round(w_bpfaced) AS BIGINT) AS winner_break_points_faced,
       try_cast(round(l_ace) AS BIGINT) AS loser_aces,
       try_cast(round(l_df) AS BIGINT) AS loser_double_faults,
       try_cast(round(l_svpt) AS BIGINT) AS loser_service_points,
       try_cast(round(l_1stin) AS BIGINT) AS loser_first_serves_in,
       try_cast(round(l_1stwon) AS BIGINT) AS loser_first_serve_points_won,
       try_cast(round(l_2ndwon) AS BIGINT) AS loser_second_serve_points_won,
       try_cast(round(l_svgms) AS BIGINT) AS loser_service_games,
       try_cast(round(l_bpsaved) AS BIGINT) AS loser_break_points_saved,
       try_cast(round(l_bpfaced) AS BIGINT) AS loser_break_points_faced
FROM (
    -- The feed's codes and their labels.
    SELECT *,
           MAP {'G': 'Grand Slam', 'M': 'Masters', 'A': 'ATP Tour', 'F': 'Futures'} AS levels,
           MAP {'WC': 'Wild Card', 'Q': 'Qualifier', 'LL': 'Lucky Loser',
                'PR': 'Protected Rating'} AS entries
    FROM matches_raw
)
