-- uses: search_corpus
SELECT DISTINCT request_id, row_id
FROM (
    SELECT row_id, round, name, unnest([NULL, tournament_level]) AS level
    FROM (
        SELECT *, unnest([NULL, tournament_name]) AS name
        FROM (SELECT *, unnest([NULL, match_round]) AS round FROM search_corpus)
    )
)
JOIN search_requests
    ON to_json([round, name, level]) = to_json([match_round, tournament_name, tournament_level])
