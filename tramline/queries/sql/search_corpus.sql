-- uses: clean_matches
SELECT row_id, story AS match_summary, match_round, tournament_name, tournament_level,
       tournament_surface, tournament_league
FROM match_stories JOIN clean_matches USING (row_id)
WHERE story IS NOT NULL
