"""The tennis data model: clean matches and players, derived statistics, and access policies."""
