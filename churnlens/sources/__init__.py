"""Table readers and writers for Parquet, CSV files, deliveries, databases and the warehouse."""
