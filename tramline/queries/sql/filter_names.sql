SELECT unnest(['clay_court_matches', 'grass_court_matches', 'hard_court_matches',
               'final_round_matches', 'grand_slam_matches']) AS filter_name
