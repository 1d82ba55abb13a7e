"""DataFrame operators: joins, aggregates and set operations."""
