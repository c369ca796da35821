"""Reconciliation of Finance's published weekly report against the POS feed."""
