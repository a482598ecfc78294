"""DataFrame-to-DataFrame operators: cleaning, statistics, drift, metrics, models."""
