-- uses: clean_matches, players_by_role
SELECT m.caller_role, w.country AS winner_country, l.country AS loser_country,
       count(match_id) AS total_matches,
       100 * count(*) FILTER (winner_rank > loser_rank)
           / nullif(count(winner_rank + loser_rank), 0) AS upset_percentage
FROM (SELECT *, unnest(['USA_PLAYERS_VIEWERS', 'ANALYST']) AS caller_role FROM clean_matches) m
LEFT JOIN players_by_role w ON winner_id = w.player_id AND m.caller_role = w.caller_role
LEFT JOIN players_by_role l ON loser_id = l.player_id AND m.caller_role = l.caller_role
GROUP BY ALL
