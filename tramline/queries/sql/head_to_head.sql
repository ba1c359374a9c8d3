-- uses: appearances
SELECT player_id AS player_a, opponent AS player_b, count(*) AS meetings,
       count(*) FILTER (won) AS wins_a, count(*) FILTER (NOT won) AS wins_b,
       min(match_date) AS first_date, max(match_date) AS last_date,
       arg_max(winner_id, turn) AS last_winner_id
FROM (SELECT *, CASE WHEN won THEN loser_id ELSE winner_id END AS opponent FROM appearances)
WHERE player_id::BIGINT < opponent::BIGINT
GROUP BY ALL
