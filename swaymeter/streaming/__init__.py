"""Structured Streaming versions of the jobs. They accept arbitrarily late data and are exactly-once across restarts."""
