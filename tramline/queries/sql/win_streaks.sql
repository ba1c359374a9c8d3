-- uses: appearances
WITH runs AS (
    SELECT player_id, losses, count(*) FILTER (won) AS wins,
           first(match_date ORDER BY turn) FILTER (won) AS first_date,
           last(match_date ORDER BY turn) FILTER (won) AS last_date
    FROM (
        SELECT *, count(*) FILTER (NOT won) OVER (PARTITION BY player_id ORDER BY turn) AS losses
        FROM appearances
    )
    GROUP BY ALL
)
SELECT player_id, max(wins) AS longest_streak,
       first(first_date ORDER BY wins DESC, losses) AS streak_start,
       first(last_date ORDER BY wins DESC, losses) AS streak_end,
       arg_max(wins, losses) AS current_streak
FROM runs
GROUP BY player_id
