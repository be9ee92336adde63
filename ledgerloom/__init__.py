"""ledgerloom: card-spend data engineering on Apache Spark.

Plain functions from DataFrames to DataFrames for replicating operational
tables, masking personal data, data-quality checks, spend and risk reports,
change streams, statistics and models, and web-listing enrichment.
"""

__version__ = "0.1.0"
