"""Readers and writers for the listing tables."""
