-- uses: build_search_index, question_vectors, search_candidates
WITH products AS (
    SELECT request_id, row_id, sum(q.weight * d.weight) AS product
    FROM question_vectors q JOIN build_search_index d USING (bucket)
    GROUP BY ALL
)
SELECT request_id, row_id, coalesce(product, 0) AS score,
       row_number() OVER (PARTITION BY request_id ORDER BY round(score, 6) DESC, row_id)::INT
           AS position
FROM search_candidates LEFT JOIN products USING (request_id, row_id)
WHERE request_id IN (SELECT request_id FROM question_vectors)
  AND row_id IN (SELECT row_id FROM build_search_index)
