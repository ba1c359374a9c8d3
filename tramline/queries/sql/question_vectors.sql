SELECT request_id, (('0x' || md5(token)[1:8])::BIGINT % 256)::INT AS bucket,
       count(*) / sqrt(sum(count(*) ** 2) OVER (PARTITION BY request_id)) AS weight
FROM (
    SELECT request_id, unnest(regexp_extract_all(lower(question), '[\pL\pN]+')) AS token
    FROM search_requests
)
GROUP BY request_id, bucket
