-- uses: clean_matches, clean_players
SELECT date_trunc('year', match_date)::DATE AS match_year,
       w.country AS winner_country, l.hand AS loser_hand,
       count(match_id) AS total_matches,
       100 * count(*) FILTER (winner_rank > loser_rank)
           / nullif(count(winner_rank + loser_rank), 0) AS upset_percentage,
       avg(winner_aces + loser_aces) AS average_aces_per_match
FROM clean_matches
LEFT JOIN clean_players w ON winner_id = w.player_id
LEFT JOIN clean_players l ON loser_id = l.player_id
WHERE match_round = 'F' AND tournament_surface = 'Hard' AND match_duration_minutes > 120
GROUP BY ALL
