"""Built-in jobs. Each takes a SparkSession and an input directory, and returns its result as a DataFrame.

A `.sql` file next to a job contains the equivalent DuckDB query; the tests compare the two results.
"""
