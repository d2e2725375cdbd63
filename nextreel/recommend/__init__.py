"""Neighbour tables, hybrid scoring and recommendation lists."""
