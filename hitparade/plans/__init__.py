"""Built-in jobs. Each takes a SparkSession and an input directory and returns a DataFrame.

Jobs that can be expressed in SQL have a DuckDB reference query in an adjacent ``*_SQL`` constant.
The tests compare the results of the job and the query.
"""
