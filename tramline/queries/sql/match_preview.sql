-- uses: clean_matches
SELECT row_number() OVER (ORDER BY match_date DESC NULLS LAST, row_id)::INT AS position,
       row_id, tournament_name, match_round, winner_id, loser_id, match_score
FROM clean_matches
QUALIFY position <= 10
