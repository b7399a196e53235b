"""Queries over the admissions tables. Each takes a SparkSession and a source, and returns a DataFrame."""
