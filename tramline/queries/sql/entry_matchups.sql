-- uses: clean_matches
SELECT tournament_level, winner_entry, loser_entry,
       count(match_id) AS total_matches,
       100 * count(*) FILTER (winner_rank > loser_rank)
           / nullif(count(winner_rank + loser_rank), 0) AS upset_percentage,
       avg(abs(winner_rank - loser_rank)) AS average_ranking_difference
FROM clean_matches
GROUP BY ALL
