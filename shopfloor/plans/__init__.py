"""The analyses of each business, with jobs over the raw tables."""
