"""Data quality checks that report invalid data and the resulting gaps in the graph."""
