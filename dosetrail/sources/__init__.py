"""Readers and writers for tables, CSV directories and saved models."""
