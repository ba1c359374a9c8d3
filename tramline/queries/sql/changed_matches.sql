SELECT * FROM main.matches_raw WHERE row_id NOT IN (SELECT row_id FROM match_changes)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, change_kind)
FROM match_changes
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY change_id DESC) = 1
        AND change_kind <> 'delete'
