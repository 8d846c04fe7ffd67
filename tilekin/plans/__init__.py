"""Batch jobs. Each takes a SparkSession and a data directory, and returns its result as a DataFrame.

Jobs that write tables also take an `output` directory, which defaults to a new one under the shared
directory. Every job deduplicates its input rows and skips malformed files, tiles and vectors; the
audit jobs report which ones are malformed.
"""
