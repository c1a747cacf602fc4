"""Readers and writers for input folders, delivered files, forecast files and stored tables."""
