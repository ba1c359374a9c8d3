-- uses: clean_matches
SELECT tournament_id, match_id, m.winner_id, m.loser_id, count(*) AS copies,
       count(DISTINCT struct_update(m, row_id := 0)) AS versions,
       last(row_id ORDER BY loaded_at, row_id) AS latest_row_id
FROM clean_matches m JOIN matches_raw USING (row_id)
GROUP BY ALL
HAVING copies > 1
