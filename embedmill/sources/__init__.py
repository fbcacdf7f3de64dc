"""Readers and writers: versioned tables, CSV, NPY shards, run reports and ground-truth bundles."""
