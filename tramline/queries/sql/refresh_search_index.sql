-- uses: indexed_documents AS earlier, changed_indexed_documents AS later
SELECT row_id,
       CASE WHEN e.match_summary IS NULL THEN 'added'
            WHEN l.match_summary IS NULL THEN 'removed'
            WHEN e.match_summary <> l.match_summary THEN 'rewritten'
            WHEN to_json(e) <> to_json(l) THEN 'relabelled'
            ELSE 'kept' END AS row_state,
       l.* EXCLUDE (row_id, match_summary)
FROM earlier e FULL JOIN later l USING (row_id)
