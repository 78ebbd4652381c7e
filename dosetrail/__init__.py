"""Medication-adherence features, models and scoring on Apache Spark."""
