-- uses: match_violations
SELECT DISTINCT measured_at, count(*) OVER so_far AS rows_measured,
       (sum(COLUMNS('^(no_|valid_).*')::INT) OVER so_far)::BIGINT AS '\0'
FROM (
    SELECT v.*, time_bucket(INTERVAL 30 MINUTE, loaded_at) + INTERVAL 30 MINUTE AS measured_at
    FROM match_violations v JOIN matches_raw USING (row_id)
)
WINDOW so_far AS (ORDER BY measured_at)
