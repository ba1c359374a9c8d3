-- uses: match_data
SELECT row_id, sha256(m.match_data) AS completion FROM match_data m
