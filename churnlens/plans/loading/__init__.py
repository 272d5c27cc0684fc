"""Queries for table loading and post-load validation."""
