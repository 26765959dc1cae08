"""Operators for any flat table. Each returns a DataFrame and composes with ``df.transform``."""
