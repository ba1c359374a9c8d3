"""Data quality. Checks measure and report; they never reject or alter a row."""
