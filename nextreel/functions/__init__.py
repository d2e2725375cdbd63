"""Row-level column expressions shared by operators and jobs."""
