"""Batch jobs for a merchant and a wallet provider to analyse their shared customers.

Each job takes a SparkSession and the location of the source tables, and returns a DataFrame.
"""
