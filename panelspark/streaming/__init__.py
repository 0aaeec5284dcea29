"""Structured Streaming jobs: panel upserts, live forecast scores, phrase labelling."""
