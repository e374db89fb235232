"""Utilities for reading source tables and writing scratch and published tables."""
