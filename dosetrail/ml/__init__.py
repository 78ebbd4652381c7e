"""Spark ML stages, model families and cross-validated search."""
