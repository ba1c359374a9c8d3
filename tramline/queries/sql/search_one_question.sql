-- uses: one_question_requests AS search_requests, hashed_search_ranking, search_corpus
SELECT request_id AS scope, position, row_id, score, match_summary
FROM hashed_search_ranking JOIN search_corpus USING (row_id)
WHERE position <= 10
