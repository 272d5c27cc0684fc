"""Column expressions for parsing and formatting dates, numbers, CSV, JSON and scores."""
