-- uses: appearances, player_profiles
SELECT player_id, full_name, count(*) FILTER (won) AS wins, count(*) FILTER (NOT won) AS losses,
       100 * wins / (wins + losses) AS win_percentage,
       count(DISTINCT tournament_id) FILTER (won AND match_round = 'F') AS titles,
       min(own_rank) FILTER (own_rank > 0) AS best_rank, sum(own_aces)::BIGINT AS aces,
       min(match_date) AS first_date, max(match_date) AS last_date
FROM appearances LEFT JOIN player_profiles USING (player_id)
GROUP BY player_id, full_name
