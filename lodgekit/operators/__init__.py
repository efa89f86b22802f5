"""Reusable plans built from DataFrame operations, written to hold up under skew."""
