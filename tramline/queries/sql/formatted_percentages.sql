-- uses: matches_by_surface AS grouped_matches, grouped_metrics
SELECT grp AS tournament_surface, metric, value,
       printf('%.2f%%', floor(value * 100 + 0.5) / 100) AS formatted
FROM grouped_metrics
UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS('_(percentage|rate|performance)$')))
