"""Maintain the title catalogue and the links between its titles."""
