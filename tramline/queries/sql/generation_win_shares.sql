-- uses: clean_matches, player_profiles
SELECT year(match_date)::INT AS season, gender, generation, count(match_id) AS total_matches,
       100 * total_matches / nullif(sum(total_matches) OVER (PARTITION BY season, gender), 0)
           AS win_share,
       count(*) FILTER (winner_age < loser_age) AS matches_with_age_advantage
FROM clean_matches LEFT JOIN player_profiles ON winner_id = player_id
GROUP BY season, gender, generation
