"""DataFrame transformations for profiles, features, sampling and metrics."""
