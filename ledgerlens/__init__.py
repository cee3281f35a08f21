"""Spark-native analytics for blockchain transaction ledgers.

``functions`` holds column expressions, ``operators`` DataFrame-to-DataFrame
steps, ``sources`` readers and writers, ``plans`` the jobs and reports over a
folder of ledger tables, and ``streaming`` the Structured Streaming jobs.
"""
