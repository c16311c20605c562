"""Job entry points. Each takes a SparkSession and a data directory and returns a DataFrame."""
