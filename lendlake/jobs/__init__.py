"""Batch jobs that read and write lake tables."""
