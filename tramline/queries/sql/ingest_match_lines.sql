WITH records AS (
    SELECT DISTINCT line_id, regexp_replace(line_text, '\r$', '') AS record
    FROM match_lines
    WHERE record <> '' AND NOT starts_with(record, 'tourney_id,')
), fields AS (
    SELECT line_id,
           regexp_full_match(record || ',', '(("([^"]|"")*"|[^",]*),){42}') AS well_formed,
           [nullif(CASE WHEN x[1] = '"' THEN replace(x[2:-2], '""', '"') ELSE x END, '')
            FOR x IN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS f
    FROM records
), checked AS (
    SELECT line_id,
           CASE WHEN NOT well_formed THEN 'bad_shape'
                WHEN len([x FOR x IN list_select(f, [4, 6, 8, 12, 18])
                          IF NOT regexp_full_match(x, '-?[0-9]+')
                             OR x IS NOT NULL AND try_cast(x AS BIGINT) IS NULL]) > 0
                  OR len([x FOR x IN [f[11]] || f[15:17] || f[21:23] || f[25:42]
                          IF NOT regexp_full_match(x, 'nan|-?[0-9]+(\.[0-9]+)?')]) > 0
                  OR NOT regexp_full_match(f[10], '\d{8}|\d{4}-\d\d-\d\d') OR f[10] < '0001'
                  OR f[10] IS NOT NULL AND try_strptime(replace(f[10], '-', ''), '%Y%m%d') IS NULL
                THEN 'bad_value' ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN f END AS v
    FROM fields
)
SELECT line_id, status,
       v[1] AS tourney_id,
       v[2] AS tourney_name,
       v[3] AS tourney_level,
       v[4]::BIGINT AS draw_size,
       v[5] AS league,
       v[6]::BIGINT AS best_of,
       v[7] AS surface,
       v[8]::BIGINT AS match_num,
       v[9] AS round,
       strptime(replace(v[10], '-', ''), '%Y%m%d')::DATE AS tourney_date,
       nullif(v[11], 'nan')::DOUBLE AS minutes,
       v[12]::BIGINT AS winner_id,
       v[13] AS winner_seed,
       v[14] AS winner_entry,
       nullif(v[15], 'nan')::DOUBLE AS winner_age,
       nullif(v[16], 'nan')::DOUBLE AS winner_rank,
       nullif(v[17], 'nan')::DOUBLE AS winner_rank_points,
       v[18]::BIGINT AS loser_id,
       v[19] AS loser_seed,
       v[20] AS loser_entry,
       nullif(v[21], 'nan')::DOUBLE AS loser_age,
       nullif(v[22], 'nan')::DOUBLE AS loser_rank,
       nullif(v[23], 'nan')::DOUBLE AS loser_rank_points,
       v[24] AS score,
       nullif(v[25], 'nan')::DOUBLE AS w_ace,
       nullif(v[26], 'nan')::DOUBLE AS w_df,
       nullif(v[27], 'nan')::DOUBLE AS w_svpt,
       nullif(v[28], 'nan')::DOUBLE AS w_1stin,
       nullif(v[29], 'nan')::DOUBLE AS w_1stwon,
       nullif(v[30], 'nan')::DOUBLE AS w_2ndwon,
       nullif(v[31], 'nan')::DOUBLE AS w_svgms,
       nullif(v[32], 'nan')::DOUBLE AS w_bpsaved,
       nullif(v[33], 'nan')::DOUBLE AS w_bpfaced,
       nullif(v[34], 'nan')::DOUBLE AS l_ace,
       nullif(v[35], 'nan')::DOUBLE AS l_df,
       nullif(v[36], 'nan')::DOUBLE AS l_svpt,
       nullif(v[37], 'nan')::DOUBLE AS l_1stin,
       nullif(v[38], 'nan')::DOUBLE AS l_1stwon,
       nullif(v[39], 'nan')::DOUBLE AS l_2ndwon,
       nullif(v[40], 'nan')::DOUBLE AS l_svgms,
       nullif(v[41], 'nan')::DOUBLE AS l_bpsaved,
       nullif(v[42], 'nan')::DOUBLE AS l_bpfaced
FROM checked
