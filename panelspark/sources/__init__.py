"""Reading source tables and storing result tables."""
