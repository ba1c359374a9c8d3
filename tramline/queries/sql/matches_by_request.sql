-- uses: resolved_metric_requests, match_percentages, filtered_matches, player_profiles
SELECT {'request_id': request_id, 'group_value': CASE dimension_name
           WHEN 'tournament_surface' THEN tournament_surface
           WHEN 'tournament_level' THEN tournament_level
           WHEN 'tournament_name' THEN tournament_name
           WHEN 'match_round' THEN match_round
           WHEN 'match_date' THEN match_date::VARCHAR
           WHEN 'winner_entry' THEN winner_entry
           WHEN 'loser_entry' THEN loser_entry
           WHEN 'winner_id' THEN winner_id
           WHEN 'loser_id' THEN loser_id
           WHEN 'country' THEN country
           WHEN 'gender' THEN gender
           WHEN 'hand' THEN hand
           WHEN 'generation' THEN generation
           WHEN 'full_name' THEN full_name
           WHEN 'player_id' THEN player_id
       END} AS grp, m.*
FROM resolved_metric_requests r
LEFT JOIN (FROM filtered_matches UNION ALL BY NAME FROM match_percentages) m
    ON r.filter_name IS NOT DISTINCT FROM m.filter_name
LEFT JOIN player_profiles
    ON player_id = CASE player_side WHEN 'winner' THEN winner_id ELSE loser_id END
    AND (caller_role IS DISTINCT FROM 'USA_PLAYERS_VIEWERS' OR country = 'USA')
WHERE valid
