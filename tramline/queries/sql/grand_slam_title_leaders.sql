-- uses: clean_matches, player_profiles
SELECT tournament_league,
       row_number() OVER (PARTITION BY tournament_league
                          ORDER BY count(DISTINCT tournament_id) DESC, winner_id::BIGINT)::INT
           AS position,
       winner_id AS player_id, full_name, country, count(DISTINCT tournament_id) AS titles,
       max(match_date) AS latest_title
FROM clean_matches LEFT JOIN player_profiles p ON winner_id = p.player_id
WHERE tournament_level = 'Grand Slam' AND match_round = 'F'
  AND winner_id IS NOT NULL AND tournament_id IS NOT NULL
GROUP BY tournament_league, winner_id, full_name, country
QUALIFY position <= 10
