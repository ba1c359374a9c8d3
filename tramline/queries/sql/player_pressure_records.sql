-- uses: appearances, classify_matches, match_sets
WITH tight AS (
    SELECT row_id, count(*) FILTER (winner_games = 7) AS by_winner,
           count(*) FILTER (loser_games = 7) AS by_loser
    FROM match_sets s WHERE s.tight GROUP BY row_id
)
SELECT player_id,
       coalesce(sum(if(won, by_winner, by_loser)), 0)::BIGINT AS tight_sets_won,
       coalesce(sum(if(won, by_loser, by_winner)), 0)::BIGINT AS tight_sets_lost,
       count(*) FILTER (battle AND won) AS battles_won,
       count(*) FILTER (battle AND NOT won) AS battles_lost,
       count(*) FILTER (comeback AND won) AS comebacks_made,
       count(*) FILTER (comeback AND NOT won) AS comebacks_conceded
FROM appearances JOIN classify_matches USING (row_id) LEFT JOIN tight USING (row_id)
GROUP BY player_id
