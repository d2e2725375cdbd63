"""Detect source changes that have no matching test."""
