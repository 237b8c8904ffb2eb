"""Feature engineering jobs that build the training tables."""
