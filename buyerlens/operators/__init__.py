"""DataFrame-in, DataFrame-out operators: refine, features, quality, analytics, models."""
