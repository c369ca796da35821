"""Read raw feeds and lookups, and write tables and exports."""
