"""Classifiers that are fitted and tuned in passes over partitioned training windows."""
