"""Readers and writers for the input and stored tables."""
