"""DataFrame operators: joins, as-of resolution, metrics, checks and analytics."""
