-- uses: match_percentages
-- The layout of a prompt's data. A null value makes the whole text null.
SELECT row_id, format(
'Tournament: {} ({})
Surface: {}
Round: {}
Duration: {} minutes
Winner:
- Rank: {}
- Aces: {}
- Age: {}
- Double Faults: {}
- First Serves In: {}
- First Serve Points Won: {}
- Second Serve Points Won: {}
- Service Games: {}
- Break Points Saved: {}
- First serve percentage: {}
- First serve win percentage: {}
- Break Points Conversion Rate: {}
- Break Points Save Percentage: {}
Loser:
- Player ID: {}
- Rank: {}
- Age: {}
- Aces: {}
- Double Faults: {}
- First Serves In: {}
- First Serve Points Won: {}
- Second Serve Points Won: {}
- Service Games: {}
- Break Points Saved: {}
- Break Points Faced: {}
- First serve percentage: {}
- First serve win percentage: {}
- Break Points Conversion Rate: {}
- Break Points Save Percentage: {}
Score: {}',
    tournament_name, tournament_level, tournament_surface, match_round, match_duration_minutes,
    winner_rank,
    winner_aces,
    printf('%.2f', floor(winner_age * 100 + 0.5) / 100),
    winner_double_faults,
    winner_first_serves_in,
    winner_first_serve_points_won,
    winner_second_serve_points_won,
    winner_service_games,
    winner_break_points_saved,
    printf('%.2f', floor(winner_first_serve_percentage * 100 + 0.5) / 100),
    printf('%.2f', floor(winner_first_serve_win_percentage * 100 + 0.5) / 100),
    coalesce(
        printf('%.2f', floor(winner_break_point_conversion_rate * 100 + 0.5) / 100), 'N/A'),
    coalesce(
        printf('%.2f', floor(winner_break_point_save_percentage * 100 + 0.5) / 100), 'N/A'),
    loser_id,
    loser_rank,
    printf('%.2f', floor(loser_age * 100 + 0.5) / 100),
    loser_aces,
    loser_double_faults,
    loser_first_serves_in,
    loser_first_serve_points_won,
    loser_second_serve_points_won,
    loser_service_games,
    loser_break_points_saved,
    loser_break_points_faced,
    printf('%.2f', floor(loser_first_serve_percentage * 100 + 0.5) / 100),
    printf('%.2f', floor(loser_first_serve_win_percentage * 100 + 0.5) / 100),
    coalesce(
        printf('%.2f', floor(loser_break_point_conversion_rate * 100 + 0.5) / 100), 'N/A'),
    coalesce(
        printf('%.2f', floor(loser_break_point_save_percentage * 100 + 0.5) / 100), 'N/A'),
    match_score
) AS match_data
FROM match_percentages
