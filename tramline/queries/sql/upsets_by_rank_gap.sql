-- uses: clean_matches
SELECT tournament_surface, tournament_best_of_sets,
       CASE WHEN gap >= 500 THEN '500+' WHEN gap >= 100 THEN '100-499' WHEN gap >= 50 THEN '50-99'
            WHEN gap >= 10 THEN '10-49' ELSE '1-9' END AS gap_band,
       count(*) AS ranked_matches, count(*) FILTER (winner_rank > loser_rank) AS total_upsets,
       100 * total_upsets / ranked_matches AS upset_percentage
FROM (SELECT *, abs(winner_rank - loser_rank) AS gap FROM clean_matches)
WHERE gap > 0
GROUP BY tournament_surface, tournament_best_of_sets, gap_band
