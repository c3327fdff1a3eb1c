"""Approximate aggregations using mergeable sketches, whose size is independent of row count."""
