"""Storage layer for job output: the store, scratch tables and exports."""
