"""Reading, ingesting and storing the raw tables."""
