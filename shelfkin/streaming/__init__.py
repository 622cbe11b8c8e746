"""Structured Streaming versions of the jobs. All of them restart without data loss or duplicates."""
