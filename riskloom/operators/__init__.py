"""DataFrame-to-DataFrame operators: cleaning, features, splits, fits, metrics."""
