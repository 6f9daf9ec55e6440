"""Batch jobs: landing, validating, building, maintaining and serving the lake."""
