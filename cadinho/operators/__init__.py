"""DataFrame-to-DataFrame transformations that do not publish tables."""
