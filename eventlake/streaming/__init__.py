"""Structured Streaming jobs. All of them keep late data and resume after a restart."""
