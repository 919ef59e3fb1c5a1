"""Data quality checks and profiling, implemented as DataFrame transformations."""
