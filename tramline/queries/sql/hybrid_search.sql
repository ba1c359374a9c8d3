-- uses: vector_search, keyword_search
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY round(score, 9) DESC, row_id)::INT
           AS position,
       row_id, vector_position, keyword_position, score
FROM (
    SELECT request_id, row_id, v.position AS vector_position, k.position AS keyword_position,
           coalesce(1 / (60 + v.position), 0) + coalesce(1 / (60 + k.position), 0) AS score
    FROM vector_search v FULL JOIN keyword_search k USING (request_id, row_id)
)
QUALIFY position <= 5
