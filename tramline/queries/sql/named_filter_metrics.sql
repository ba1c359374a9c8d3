-- uses: filtered_matches
SELECT filter_name,
       count(match_id) AS total_matches,
       avg(match_duration_minutes) AS average_match_duration,
       avg(winner_aces + loser_aces) AS average_aces_per_match,
       100 * count(*) FILTER (winner_rank > loser_rank)
           / nullif(count(winner_rank + loser_rank), 0) AS upset_percentage
FROM filtered_matches
GROUP BY ALL
