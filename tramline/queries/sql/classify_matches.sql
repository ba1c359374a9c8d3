-- uses: match_sets
SELECT row_id, sets_played, tight_sets,
       finished AND coalesce(best_of = 5 AND sets_played = 5
                             OR best_of = 3 AND sets_played = 3 AND tight_sets > 0, false)
           AS battle,
       finished AND coalesce(first_lost = 1, false) AS comeback,
       finished AND first_lost IS NULL AND tight_sets = 0 AS domination
FROM (
    SELECT row_id, best_of, count(set_number)::INT AS sets_played,
           count(*) FILTER (tight)::INT AS tight_sets,
           min(set_number) FILTER (winner_games < loser_games) AS first_lost,
           count(set_number) > 0 AND NOT regexp_matches(score, '[A-Za-z]') AS finished
    FROM matches_raw LEFT JOIN match_sets USING (row_id)
    GROUP BY row_id, best_of, score
)
