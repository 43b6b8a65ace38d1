"""DataFrame operators: each takes a feed, and often a table of queries, and returns a DataFrame."""
