-- uses: clean_matches
SELECT *,
       row_number() OVER (PARTITION BY player_id
                          ORDER BY match_date NULLS FIRST, tournament_id NULLS FIRST,
                                   match_id::BIGINT NULLS FIRST, row_id, won DESC) AS turn
FROM (
    SELECT *, true AS won, winner_id AS player_id, winner_rank AS own_rank, winner_age AS own_age,
           winner_aces AS own_aces
    FROM clean_matches
    UNION ALL
    SELECT *, false, loser_id, loser_rank, loser_age, loser_aces FROM clean_matches
)
WHERE player_id IS NOT NULL
