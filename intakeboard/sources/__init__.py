"""Reading the admissions tables and storing results."""
