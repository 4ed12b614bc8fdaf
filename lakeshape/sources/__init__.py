"""Readers and writers of lake data."""
