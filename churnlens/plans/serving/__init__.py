"""Queries for online serving and prediction logging."""
