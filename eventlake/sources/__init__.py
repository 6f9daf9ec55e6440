"""Readers and writers for the staging directory, the lake and other persisted tables."""
