-- uses: hashed_search_ranking, search_corpus
SELECT r.request_id, h.row_id, score, d.* EXCLUDE (row_id)
FROM search_requests r
LEFT JOIN hashed_search_ranking h ON h.request_id = r.request_id AND position = 1
LEFT JOIN search_corpus d ON d.row_id = h.row_id
