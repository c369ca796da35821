"""Governed metrics, the metric catalogue, and additional sales, cold chain, handling and order analytics."""
