"""Models trained on traffic data. Each reports its performance on held-out data."""
