-- uses: clean_matches
WITH names AS (
    SELECT tournament_id, tournament_name AS usual_name
    FROM clean_matches WHERE tournament_name IS NOT NULL
    GROUP BY tournament_id, tournament_name
    QUALIFY row_number() OVER (PARTITION BY tournament_id
                               ORDER BY count(*) DESC, tournament_name) = 1
), finals AS (
    SELECT tournament_id, winner_id AS champion_id, loser_id AS runner_up_id
    FROM clean_matches WHERE match_round = 'F'
    QUALIFY row_number() OVER (PARTITION BY tournament_id ORDER BY row_id DESC) = 1
)
SELECT tournament_id, usual_name AS tournament_name, min(match_date) AS start_date,
       count(*) AS match_rows, len(list_distinct(list(winner_id) || list(loser_id))) AS players,
       champion_id, runner_up_id,
       sum(match_duration_minutes) FILTER (winner_id = champion_id)::BIGINT AS champion_minutes
FROM clean_matches LEFT JOIN names USING (tournament_id) LEFT JOIN finals USING (tournament_id)
WHERE tournament_id IS NOT NULL
GROUP BY ALL
