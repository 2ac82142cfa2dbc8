"""Household finance and market analytics on Apache Spark.

Each domain package contains plain ``DataFrame -> DataFrame`` transformations and a ``jobs`` module
whose functions take ``(spark, input_dir, store_dir=None)``, read and write tables, and return
their result as a DataFrame. ``hearthledger.plans`` chains those jobs into the daily runs.
"""

__version__ = "0.1.0"
