-- uses: clean_matches
WITH checked AS (
    SELECT year(match_date)::INT AS season,
           match_round NOT IN ('R128', 'R64', 'R32', 'R16', 'QF', 'SF', 'F', 'RR') AS known_round,
           winner_id = loser_id AS distinct_opponents,
           winner_first_serves_in > winner_service_points
               OR loser_first_serves_in > loser_service_points AS serves_within_points,
           least(*COLUMNS('_(aces|faults|service_points|in|won|games|saved|faced)$')) < 0
               AS no_negative_counts,
           match_duration_minutes IS NULL AS duration_mostly_known
    FROM clean_matches
)
SELECT season, expectation, count(*) FILTER (violated) AS value, count(*) AS rows_measured,
       if(expectation = 'duration_mostly_known', 5 * value <= rows_measured, value = 0) AS passed
FROM checked UNPIVOT INCLUDE NULLS (violated FOR expectation IN (COLUMNS(* EXCLUDE (season))))
GROUP BY season, expectation
