"""Column expressions that define each business rule once, for use by all jobs."""
