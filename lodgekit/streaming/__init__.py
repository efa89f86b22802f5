"""Structured Streaming jobs over landing folders, and versioned tables for their merges."""

# Files are read however late they land; by default a stream skips those a week older than its newest.
ANY_AGE = "36500d"
