"""Readers for warehouse tables and raw feeds."""
