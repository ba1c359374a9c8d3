-- uses: changed_matches AS matches_raw, match_percentages, match_data
SELECT match_percentages.*, match_data.match_data IS NOT NULL AS has_summary
FROM match_percentages JOIN match_data USING (row_id)
