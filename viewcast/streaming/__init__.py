"""Structured Streaming versions of the log jobs, fed as files land."""
