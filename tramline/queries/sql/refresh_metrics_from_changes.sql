-- uses: merge_match_changes
SELECT year(match_date)::INT AS season, tournament_surface,
       count(match_id) AS total_matches,
       sum(winner_aces + loser_aces)::BIGINT AS total_aces,
       avg(match_duration_minutes) AS average_match_duration,
       max(match_duration_minutes) AS max_match_duration,
       100 * count(*) FILTER (winner_rank > loser_rank)
           / nullif(count(winner_rank + loser_rank), 0) AS upset_percentage
FROM merge_match_changes
GROUP BY ALL
