-- uses: search_corpus
SELECT row_id, (('0x' || md5(token)[1:8])::BIGINT % 256)::INT AS bucket,
       count(*) / sqrt(sum(count(*) ** 2) OVER (PARTITION BY row_id)) AS weight
FROM (
    SELECT row_id, unnest(regexp_extract_all(lower(match_summary), '[\pL\pN]+')) AS token
    FROM search_corpus
)
GROUP BY row_id, bucket
