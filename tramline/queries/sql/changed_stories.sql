SELECT row_id, story FROM main.match_stories WHERE row_id NOT IN (SELECT row_id FROM story_changes)
UNION ALL
SELECT row_id, story
FROM story_changes
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY change_id DESC) = 1
        AND change_kind <> 'delete'
