"""Readers and writers of transaction tables."""
