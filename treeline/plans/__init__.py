"""Batch jobs that move records from the paginated API to the result tables."""
