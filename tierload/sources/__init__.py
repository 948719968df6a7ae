"""Readers and writers for layer tables, landing files and delimited files."""
