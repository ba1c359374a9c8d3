-- uses: appearances, clean_players
SELECT row_id, if(won, 'winner', 'loser') AS side, player_id, own_age AS recorded_age,
       (match_date - birthdate) / 365.25::DOUBLE AS expected_age
FROM appearances JOIN clean_players USING (player_id)
WHERE abs(recorded_age - expected_age) > 1
