"""Dry-run plans, computed from a file listing without touching storage."""
