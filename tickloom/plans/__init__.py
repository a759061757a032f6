"""Predefined queries and jobs over the standard tables.

A plan takes a SparkSession and a data directory and returns a DataFrame. Plans only connect tables to the
operators, jobs and streams in the other packages, so they also serve as examples of using those on other data.
"""
