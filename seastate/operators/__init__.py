"""DataFrame -> DataFrame operators over card tables."""
