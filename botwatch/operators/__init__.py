"""DataFrame operators: intervals, exact rank cuts and splits, Bloom filters, the cascade, metrics."""
