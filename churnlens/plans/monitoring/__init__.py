"""Queries that measure model quality and drift."""
