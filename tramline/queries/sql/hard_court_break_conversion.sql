-- uses: clean_matches
SELECT avg((loser_break_points_faced - loser_break_points_saved) / loser_break_points_faced * 100)
           AS average_breakpoint_conversion
FROM clean_matches
WHERE tournament_surface = 'Hard' AND loser_break_points_faced > 0
