"""Queries for subscriber scoring and churn risk reporting."""
