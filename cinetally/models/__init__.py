"""User preference models, each evaluated on held-out data."""
