-- uses: clean_matches
SELECT grouping(season) = 0 AS by_season, grouping(tournament_surface) = 0 AS by_surface,
       grouping(tournament_level) = 0 AS by_level, season, tournament_surface, tournament_level,
       count(match_id) AS total_matches,
       avg(match_duration_minutes) AS average_match_duration,
       avg(winner_aces + loser_aces) AS average_aces_per_match,
       100 * count(*) FILTER (winner_rank > loser_rank)
           / nullif(count(winner_rank + loser_rank), 0) AS upset_percentage
FROM (SELECT *, year(match_date)::INT AS season FROM clean_matches)
GROUP BY CUBE (season, tournament_surface, tournament_level)
