"""Publish, ingest, store, validate and analyse streams of sign-ups and user events on Spark."""
