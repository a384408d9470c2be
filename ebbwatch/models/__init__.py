"""Spark ML models: gradient-boosted trees, their tuning and ensemble, and the sequence network."""
