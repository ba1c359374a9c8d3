-- uses: classify_matches
SELECT row_id, claim, count(*) AS mentions, score AS match_score
FROM (
    SELECT row_id, word AS claim
    FROM (
        SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM (SELECT row_id, regexp_extract_all(lower(story), '[\pL\pN]+') AS words
              FROM match_stories)
    )
    WINDOW story AS (PARTITION BY row_id ORDER BY place)
    QUALIFY NOT (lag(word, 2, '') OVER story = 'not' AND lag(word, 1, '') OVER story = 'a')
)
JOIN classify_matches USING (row_id)
JOIN matches_raw USING (row_id)
WHERE claim = 'battle' AND NOT battle OR claim = 'comeback' AND NOT comeback
   OR claim = 'domination' AND NOT domination
GROUP BY ALL
