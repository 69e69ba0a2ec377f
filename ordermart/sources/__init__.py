"""Readers for the order export and the published tables."""
