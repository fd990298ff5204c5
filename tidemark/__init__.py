"""tidemark: property-listing analytics on Spark.

Raw scraper output becomes property, event and geocode tables; market measures,
price models and listing rankings are computed from them with DataFrames.
"""

__version__ = "0.1.0"
