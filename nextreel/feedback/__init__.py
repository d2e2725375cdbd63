"""Validate, aggregate and monitor viewing feedback."""
