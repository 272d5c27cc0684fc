"""Queries on memberships, audiences and segments."""
