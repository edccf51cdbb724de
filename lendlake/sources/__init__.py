"""Readers and writers for the lake, statement files, API responses and exports."""
