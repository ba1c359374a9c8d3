-- uses: filter_names, match_percentages
SELECT * FROM filter_names LEFT JOIN match_percentages ON
    CASE filter_name
        WHEN 'clay_court_matches' THEN tournament_surface = 'Clay'
        WHEN 'grass_court_matches' THEN tournament_surface = 'Grass'
        WHEN 'hard_court_matches' THEN tournament_surface = 'Hard'
        WHEN 'final_round_matches' THEN match_round = 'F'
        WHEN 'grand_slam_matches' THEN tournament_level = 'Grand Slam'
    END
