"""Offline and online evaluation of recommendations."""
