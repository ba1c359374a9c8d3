-- uses: appearances
WITH days AS (SELECT DISTINCT player_id, match_date FROM appearances WHERE match_date IS NOT NULL)
SELECT d.player_id, d.match_date,
       count(*) FILTER (won AND d.match_date - a.match_date <= 364) AS prior_wins,
       count(*) FILTER (NOT won AND d.match_date - a.match_date <= 364) AS prior_losses,
       100 * prior_wins / nullif(prior_wins + prior_losses, 0) AS prior_win_percentage,
       min(d.match_date - a.match_date)::INT AS days_since_last
FROM days d LEFT JOIN appearances a ON a.player_id = d.player_id AND a.match_date < d.match_date
GROUP BY d.player_id, d.match_date
