"""Warehouse tables defined as DataFrame transformations in three layers: staging, clean and marts."""
