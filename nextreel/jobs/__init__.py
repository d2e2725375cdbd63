"""Batch jobs that read input tables, transform them and publish the results atomically."""
