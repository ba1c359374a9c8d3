-- uses: match_percentages
SELECT tournament_surface AS grp, * FROM match_percentages
