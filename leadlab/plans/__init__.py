"""Whole jobs: each reads the source tables from a folder and returns a DataFrame."""
