"""Batch jobs that read one layer, publish the next and report their results."""
