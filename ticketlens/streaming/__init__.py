"""Structured Streaming jobs over the live ticket feed and arriving export files."""
