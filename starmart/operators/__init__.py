"""Warehouse operators: generic DataFrame-to-DataFrame steps."""
