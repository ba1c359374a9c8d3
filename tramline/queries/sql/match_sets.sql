SELECT row_id, set_number::INT AS set_number, games[1]::INT AS winner_games,
       games[2]::INT AS loser_games, games[3]::INT AS tiebreak_points,
       (winner_games, loser_games) IN ((7, 6), (6, 7)) AS tight
FROM (
    SELECT row_id, generate_subscripts(pieces, 1) AS set_number,
           regexp_extract_all(unnest(pieces), '[0-9]+') AS games
    FROM (
        SELECT row_id,
               [piece FOR piece IN string_split(score, ' ')
                IF regexp_full_match(piece, '\d\d?-\d\d?(\(\d\d?\))?|\[\d\d?-\d\d?\]')] AS pieces
        FROM matches_raw
    )
)
