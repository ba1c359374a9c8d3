-- uses: appearances
SELECT player_id, tournament_surface, count(*) AS appearances,
       100 * sum(if(won, w_won, l_won)) / sum(if(won, w_points, l_points))
           AS serve_points_won_percentage,
       100 * sum(if(won, l_points - l_won, w_points - w_won)) / sum(if(won, l_points, w_points))
           AS return_points_won_percentage
FROM (
    SELECT *, winner_service_points AS w_points, loser_service_points AS l_points,
           winner_first_serve_points_won + winner_second_serve_points_won AS w_won,
           loser_first_serve_points_won + loser_second_serve_points_won AS l_won
    FROM appearances
)
WHERE w_points > 0 AND l_points > 0 AND w_won + l_won IS NOT NULL
GROUP BY ALL
