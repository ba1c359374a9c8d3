-- uses: search_corpus, search_candidates
WITH documents AS (
    SELECT row_id, regexp_extract_all(lower(match_summary), '[\pL\pN]+') AS tokens,
           count(*) OVER () AS total, len(tokens) / avg(len(tokens)) OVER () AS relative_length
    FROM search_corpus WHERE len(tokens) > 0
), postings AS (
    SELECT *, count(*) AS f, count(*) OVER (PARTITION BY token) AS n
    FROM (SELECT row_id, total, relative_length, unnest(tokens) AS token FROM documents)
    GROUP BY row_id, total, relative_length, token
), asked AS (
    SELECT DISTINCT request_id, unnest(regexp_extract_all(lower(question), '[\pL\pN]+')) AS token
    FROM search_requests
), scores AS (
    SELECT request_id, row_id,
           sum(ln(1 + (total - n + 0.5) / (n + 0.5)) * f * 2.2
               / (f + 1.2 * (0.25 + 0.75 * relative_length))) AS score
    FROM asked JOIN postings USING (token) JOIN search_candidates USING (request_id, row_id)
    GROUP BY ALL
)
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY round(score, 6) DESC, row_id)::INT
           AS position,
       row_id, score
FROM scores
QUALIFY position <= 10
