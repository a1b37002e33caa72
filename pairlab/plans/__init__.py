"""Spark ML pipelines, model training and tuning, and the named jobs over pair tables."""
