"""shelfmart: a Spark-native sales warehouse for a bookstore.

The package turns flat sales lines into a validated star schema, reports on
it, enriches titles from recorded or live book-lookup services, profiles data
quality and trains profit models.  Every operator is a function from
DataFrames to DataFrames; the jobs in :mod:`shelfmart.plans` wire them to
Parquet tables on shared storage.
"""

__version__ = "0.1.0"
