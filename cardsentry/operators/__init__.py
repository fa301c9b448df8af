"""DataFrame-to-DataFrame operators: windows, statistics, features, splits, metrics, drift."""
