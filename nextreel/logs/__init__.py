"""Filtering, formatting, parsing and summarising run logs."""
