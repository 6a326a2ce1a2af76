"""DataFrame-to-DataFrame jobs of the pool engine."""
