-- uses: clean_players, clean_reloaded_players
SELECT later.*,
       CASE WHEN earlier.player_id IS NULL THEN 'added'
            WHEN to_json(earlier) = to_json(later) THEN 'kept' ELSE 'changed' END AS row_state
FROM clean_reloaded_players later
LEFT JOIN clean_players earlier ON earlier.player_id = later.player_id
UNION ALL
SELECT *, 'removed' FROM clean_players ANTI JOIN clean_reloaded_players USING (player_id)
