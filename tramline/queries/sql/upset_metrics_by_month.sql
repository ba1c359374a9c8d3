-- uses: clean_matches
SELECT date_trunc('month', match_date)::DATE AS match_month,
       count(*) FILTER (winner_rank > loser_rank) AS total_upsets,
       100 * count(*) FILTER (winner_rank > loser_rank)
           / nullif(count(winner_rank + loser_rank), 0) AS upset_percentage,
       avg(abs(winner_rank - loser_rank)) AS average_ranking_difference,
       avg(abs(winner_seed - loser_seed)) AS average_seed_difference,
       avg(abs(winner_age - loser_age)) AS average_age_difference,
       count(*) FILTER (winner_age < loser_age) AS matches_with_age_advantage
FROM clean_matches
GROUP BY ALL
