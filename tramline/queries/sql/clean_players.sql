SELECT player_id::VARCHAR AS player_id, name_first AS first_name, name_last AS last_name,
       coalesce(MAP {'R': 'Right', 'L': 'Left'}[hand], hand) AS hand, country, gender,
       CASE WHEN regexp_full_match(birthdate, '[0-9]{8}') AND birthdate >= '0001'
            THEN try_strptime(birthdate, '%Y%m%d')::DATE END AS birthdate
FROM players_raw
