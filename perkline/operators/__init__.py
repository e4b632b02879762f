"""Relational building blocks reused by the jobs."""
