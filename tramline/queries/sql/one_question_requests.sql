SELECT request_id, 'a fierce battle with a comeback on clay' AS question,
       NULL::VARCHAR AS match_round, NULL::VARCHAR AS tournament_name, tournament_level
FROM (VALUES ('all', NULL), ('grand_slam', 'Grand Slam')) AS scopes(request_id, tournament_level)
