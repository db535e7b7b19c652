"""Readers and writers for dumps, exported tables, saved models and incrementally updated tables."""
