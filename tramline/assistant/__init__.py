"""Answer a table of natural-language questions using metric queries and match summary search."""
