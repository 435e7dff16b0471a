"""DataFrame-to-DataFrame operators: joins, aggregates, splits, user functions, graph search."""
