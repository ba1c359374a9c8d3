-- uses: clean_matches, player_profiles
SELECT row_id, match_date, tournament_name,
       winner_id, w.full_name AS winner_full_name, w.country AS winner_country,
       w.gender AS winner_gender, w.hand AS winner_hand, w.generation AS winner_generation,
       loser_id, l.full_name AS loser_full_name, l.country AS loser_country,
       l.gender AS loser_gender, l.hand AS loser_hand, l.generation AS loser_generation
FROM clean_matches
LEFT JOIN player_profiles w ON winner_id = w.player_id
LEFT JOIN player_profiles l ON loser_id = l.player_id
