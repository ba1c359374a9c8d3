-- uses: clean_matches
WITH seasons AS (
    SELECT tournament_league, tournament_surface, year(match_date)::INT AS season,
           count(*) AS measured_matches, avg(winner_aces + loser_aces) AS average_aces_per_match
    FROM clean_matches WHERE match_date IS NOT NULL AND winner_aces + loser_aces IS NOT NULL
    GROUP BY ALL
)
SELECT s.*, max(p.average_aces_per_match) FILTER (p.season = s.season - 1) AS previous_average,
       sum(p.average_aces_per_match * p.measured_matches) / sum(p.measured_matches)
           AS five_season_average
FROM seasons s JOIN seasons p
    ON s.tournament_league IS NOT DISTINCT FROM p.tournament_league
    AND s.tournament_surface IS NOT DISTINCT FROM p.tournament_surface
    AND s.season - p.season BETWEEN 0 AND 4
GROUP BY ALL
