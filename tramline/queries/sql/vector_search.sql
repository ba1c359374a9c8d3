-- uses: vector_scores
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY round(score, 6) DESC, row_id)::INT
           AS position,
       row_id, score
FROM vector_scores
QUALIFY position <= 10
