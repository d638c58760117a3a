"""Reusable DataFrame transformations that the jobs and analyses are built from."""
