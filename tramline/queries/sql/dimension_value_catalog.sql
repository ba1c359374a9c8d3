-- uses: clean_matches, player_profiles
WITH held AS (
    FROM (SELECT COLUMNS(['tournament_surface', 'tournament_level', 'tournament_name', 'match_round',
                          'match_date', 'winner_entry', 'loser_entry', 'winner_id', 'loser_id'])::VARCHAR
          FROM clean_matches) UNPIVOT INCLUDE NULLS (value FOR dimension IN (COLUMNS(*)))
    UNION ALL
    FROM (SELECT * EXCLUDE (player_age) FROM player_profiles)
        UNPIVOT INCLUDE NULLS (value FOR dimension IN (COLUMNS(*)))
), counted AS (SELECT dimension, value, count(*) AS row_count FROM held GROUP BY ALL)
SELECT *, first_value(value) OVER (alike ORDER BY row_count DESC, value) AS usual_value,
       (sum(row_count) OVER alike - row_count)::BIGINT AS missed_rows
FROM counted
WINDOW alike AS (PARTITION BY dimension, lower(trim(value, ' ')))
