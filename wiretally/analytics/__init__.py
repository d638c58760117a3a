"""Reports on capture files, host and service names, and traffic.

A flows DataFrame is always the output of `valid_flows`. Analyses that need rejected rows, or only a
small subset of rows, take the raw records instead and validate the rows they use.
"""
