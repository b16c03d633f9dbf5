"""estatelens: property-listing analytics and valuation on Apache Spark.

The package turns stored advert pages and CSV exports into a clean,
deduplicated listings table, describes the market, trains and compares price
models and values whole tables of properties.  Every operator is a function
from DataFrames to DataFrames, so Catalyst plans the whole chain.
"""

__all__ = ["session"]
