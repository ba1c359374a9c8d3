-- uses: changed_matches AS matches_raw, clean_matches
SELECT * FROM clean_matches
