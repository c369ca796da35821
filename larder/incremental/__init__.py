"""Incremental loads that update warehouse tables from new data without a full rebuild."""
