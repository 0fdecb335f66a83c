"""Queries and jobs composed from the operators; each takes a session and paths."""
