"""Queries that prepare training data, fit models and inspect them."""
