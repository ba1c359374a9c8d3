"""Player, tournament and trend analytics computed from cleaned match data."""
