-- uses: appearances
WITH seasons AS (
    SELECT player_id, year(match_date)::INT AS season, min(own_rank) AS best_rank,
           arg_max(own_rank, turn) AS closing_rank
    FROM appearances WHERE own_rank > 0 AND match_date IS NOT NULL
    GROUP BY ALL
)
SELECT s.*, p.closing_rank - s.closing_rank AS places_gained
FROM seasons s LEFT JOIN seasons p ON p.player_id = s.player_id AND p.season = s.season - 1
