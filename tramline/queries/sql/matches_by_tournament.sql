-- uses: match_percentages
SELECT tournament_name AS grp, * FROM match_percentages
