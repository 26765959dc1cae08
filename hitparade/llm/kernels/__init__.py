"""Vectorised array kernels that process one bounded batch of a table within a Spark task."""
