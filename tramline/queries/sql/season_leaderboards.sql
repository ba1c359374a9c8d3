-- uses: clean_matches
WITH scorecards AS (
SELECT year(match_date)::INT AS season, tournament_name,
       avg(match_duration_minutes) AS average_match_duration,
       avg(winner_aces + loser_aces) AS average_aces_per_match,
       100 * count(*) FILTER (winner_rank > loser_rank)
           / nullif(count(winner_rank + loser_rank), 0) AS upset_percentage
FROM clean_matches
WHERE match_date IS NOT NULL AND tournament_name IS NOT NULL
GROUP BY ALL
)
SELECT season, metric,
       row_number() OVER (
           PARTITION BY season, metric
           ORDER BY round(value, 6) * CASE metric WHEN 'average_match_duration' THEN 1 ELSE -1 END,
                    tournament_name)::INT AS position,
       tournament_name, value
FROM (UNPIVOT scorecards ON COLUMNS(* EXCLUDE (season, tournament_name))
      INTO NAME metric VALUE value)
QUALIFY position <= 5
