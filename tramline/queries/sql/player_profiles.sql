-- uses: clean_players
SELECT player_id, first_name || ' ' || last_name AS full_name, country, gender, hand,
       CASE WHEN born < 1928 THEN 'Greatest Generation' WHEN born < 1946 THEN 'Silent Generation'
            WHEN born < 1965 THEN 'Baby Boomers' WHEN born < 1981 THEN 'Gen X'
            WHEN born < 1997 THEN 'Millennials' WHEN born < 2013 THEN 'Gen Z' END AS generation,
       (2026 - born)::INT AS player_age
FROM (SELECT *, year(birthdate) AS born FROM clean_players)
