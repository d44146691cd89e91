"""Readers, writers and output directory management for jobs."""
