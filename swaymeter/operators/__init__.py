"""Reusable DataFrame transformations. None requires all rows of a key to be processed in a single task."""
