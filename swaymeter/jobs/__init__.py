"""Job entry points that take input paths and output directories."""
