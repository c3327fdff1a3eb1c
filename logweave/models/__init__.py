"""Models that are trained and stored as tables because their parameters scale with the data."""
