"""Queries that build, store and audit features."""
