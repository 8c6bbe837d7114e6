"""Spark runtime support shared by all jobs: session setup, scratch tables and I/O tasks."""
