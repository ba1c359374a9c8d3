-- uses: clean_matches, clean_players
SELECT tournament_surface, w.hand AS winner_hand, l.hand AS loser_hand,
       count(match_id) AS total_matches,
       avg(winner_aces + loser_aces) AS average_aces_per_match,
       100 * count(*) FILTER (winner_rank > loser_rank)
           / nullif(count(winner_rank + loser_rank), 0) AS upset_percentage
FROM clean_matches
LEFT JOIN clean_players w ON winner_id = w.player_id
LEFT JOIN clean_players l ON loser_id = l.player_id
GROUP BY ALL
