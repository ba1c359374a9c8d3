-- uses: appearances, clean_players
SELECT player_id, count(*) FILTER (won) AS as_winner, count(*) FILTER (NOT won) AS as_loser,
       min(match_date) AS first_date, max(match_date) AS last_date
FROM appearances ANTI JOIN clean_players USING (player_id)
GROUP BY player_id
