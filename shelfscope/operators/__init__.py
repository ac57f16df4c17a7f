"""DataFrame-to-DataFrame operators: sales lines, member and product aggregates."""
