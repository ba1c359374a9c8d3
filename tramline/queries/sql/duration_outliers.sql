-- uses: clean_matches
WITH placed AS (
    SELECT *, row_number() OVER (kind ORDER BY match_duration_minutes) AS place,
           count(*) OVER kind AS n
    FROM clean_matches WHERE match_duration_minutes IS NOT NULL
    WINDOW kind AS (PARTITION BY tournament_surface, tournament_best_of_sets)
)
SELECT row_id, match_duration_minutes,
       max(match_duration_minutes) FILTER (place = ceil(n / 4)) OVER kind AS lower_quartile,
       max(match_duration_minutes) FILTER (place = ceil(3 * n / 4)) OVER kind AS upper_quartile
FROM placed
WINDOW kind AS (PARTITION BY tournament_surface, tournament_best_of_sets)
QUALIFY match_duration_minutes <= 0
     OR match_duration_minutes < lower_quartile - 3 * (upper_quartile - lower_quartile)
     OR match_duration_minutes > upper_quartile + 3 * (upper_quartile - lower_quartile)
