"""DataFrame operators: settling, cleaning, features, splits, metrics and profiling."""
