"""Batch jobs that read files or modify a store."""
