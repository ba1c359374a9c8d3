-- uses: matches_by_tournament AS grouped_matches, grouped_metrics
SELECT grp AS tournament_name, * EXCLUDE (grp) FROM grouped_metrics
