-- uses: clean_matches
SELECT fact, count(value) AS known, count(*) - count(value) AS missing, min(value) AS minimum,
       max(value) AS maximum, avg(value) AS mean, median(value) AS median
FROM (
    SELECT COLUMNS(
        '_(minutes|sets|size|seed|age|rank|points|aces|faults|in|won|games|saved|faced)$'
    )::DOUBLE
    FROM clean_matches
) UNPIVOT INCLUDE NULLS (value FOR fact IN (COLUMNS(*)))
GROUP BY fact
