-- uses: search_candidates
WITH usable AS (
    SELECT kind, id, embedding::DOUBLE[] AS vector
    FROM (
        SELECT 'request' AS kind, request_id AS id, embedding FROM search_requests
        UNION ALL
        SELECT 'story', row_id, embedding FROM match_stories
    )
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
      AND len([x FOR x IN embedding IF x <> 0]) > 0
)
SELECT request_id, row_id, list_cosine_similarity(r.vector, s.vector) AS score
FROM search_candidates
JOIN usable r ON r.kind = 'request' AND r.id = request_id
JOIN usable s ON s.kind = 'story' AND s.id = row_id
