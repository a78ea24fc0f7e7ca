"""DataFrame operators: cleaning, collapse, lookup joins, ranking, quantiles, partitioning."""
