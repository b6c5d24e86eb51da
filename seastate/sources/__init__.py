"""Readers for card listings and line tables."""
