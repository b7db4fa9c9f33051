"""Batch jobs. Each reads one zone under a storage root and writes the next."""
