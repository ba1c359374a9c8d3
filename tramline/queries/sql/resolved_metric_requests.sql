-- uses: filter_names, all_metrics_by_tournament
WITH declared AS (
    SELECT 'filter' AS kind, filter_name AS name, false AS of_player FROM filter_names
    UNION ALL
    SELECT 'metric', column_name, false
    FROM (DESCRIBE SELECT * EXCLUDE (tournament_name) FROM all_metrics_by_tournament)
    UNION ALL
    SELECT 'dimension', unnest(['tournament_surface', 'tournament_level', 'tournament_name',
        'match_round', 'match_date', 'winner_entry', 'loser_entry', 'winner_id', 'loser_id']), false
    UNION ALL
    SELECT 'dimension',
           unnest(['country', 'gender', 'hand', 'generation', 'full_name', 'player_id']), true
), terms AS (
    SELECT name AS term, * FROM declared
    UNION ALL
    SELECT term, d.* FROM model_terms t JOIN declared d ON name = field_name
    WHERE NOT EXISTS (FROM declared o WHERE o.kind = d.kind AND o.name = t.term)
)
SELECT request_id, player_side, caller_role,
       m.name AS metric_name, d.name AS dimension_name, f.name AS filter_name,
       coalesce(m.name IS NOT NULL AND (filter_term IS NULL OR f.name IS NOT NULL)
                AND (dimension_term IS NULL
                     OR d.name IS NOT NULL
                        AND (NOT d.of_player OR player_side IN ('winner', 'loser'))),
                false) AS valid
FROM metric_requests
LEFT JOIN terms m ON m.kind = 'metric' AND m.term = lower(trim(metric_term, ' '))
LEFT JOIN terms d ON d.kind = 'dimension' AND d.term = lower(trim(dimension_term, ' '))
LEFT JOIN terms f ON f.kind = 'filter' AND f.term = lower(trim(filter_term, ' '))
