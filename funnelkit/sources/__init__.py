"""Reading source tables, landing raw feeds and writing results out."""
