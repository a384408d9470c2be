"""End-to-end batch jobs. Each takes input paths, settings and an output directory."""
