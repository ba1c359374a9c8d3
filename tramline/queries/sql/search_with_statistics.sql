-- uses: vector_search, clean_matches, matches_with_players
SELECT request_id, count(row_id) AS hits,
       avg(match_duration_minutes) AS average_match_duration,
       avg(winner_aces + loser_aces) AS average_aces_per_match,
       100 * count(*) FILTER (winner_rank > loser_rank)
           / nullif(count(winner_rank + loser_rank), 0) AS upset_percentage,
       max(row_id) FILTER (position = 1) AS best_row_id,
       max(match_score) FILTER (position = 1) AS best_match_score,
       max(winner_full_name) FILTER (position = 1) AS best_winner_name,
       max(loser_full_name) FILTER (position = 1) AS best_loser_name
FROM search_requests
LEFT JOIN vector_search USING (request_id)
LEFT JOIN clean_matches USING (row_id)
LEFT JOIN matches_with_players USING (row_id)
GROUP BY request_id
