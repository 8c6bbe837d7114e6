"""Structured Streaming jobs that keep tables up to date and recover after restarts."""
