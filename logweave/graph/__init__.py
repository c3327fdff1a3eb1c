"""A property graph stored as node and edge tables, and the loaders that populate it."""
