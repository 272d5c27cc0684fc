"""Batch jobs that publish tables to a warehouse. Each is safe to rerun after an interruption."""
