-- uses: search_corpus, build_search_index
SELECT *
FROM search_corpus
JOIN (
    SELECT row_id, count(*) AS buckets, max(weight) AS top_weight
    FROM build_search_index
    GROUP BY row_id
) USING (row_id)
