"""Data quality checks for the raw feeds and the built warehouse. Each check returns its results as a DataFrame."""
