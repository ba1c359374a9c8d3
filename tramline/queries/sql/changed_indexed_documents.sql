-- uses: changed_matches AS matches_raw, changed_stories AS match_stories, indexed_documents
SELECT * FROM indexed_documents
