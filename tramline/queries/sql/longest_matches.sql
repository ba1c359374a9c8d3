-- uses: clean_matches, matches_with_players
SELECT year(m.match_date)::INT AS season,
       row_number() OVER (PARTITION BY season ORDER BY match_duration_minutes DESC, row_id)::INT
           AS position,
       row_id, match_duration_minutes, m.tournament_name, match_round,
       winner_full_name AS winner_name, loser_full_name AS loser_name, match_score
FROM clean_matches m JOIN matches_with_players USING (row_id)
WHERE m.match_date IS NOT NULL AND match_duration_minutes IS NOT NULL
QUALIFY position <= 10
