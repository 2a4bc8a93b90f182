"""End-to-end batch jobs. Each takes a SparkSession and the folder holding the input tables
and returns the DataFrame behind one report, chart or load."""
