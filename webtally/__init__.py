"""webtally: web-session analytics, crawl catalogs and text hash classes on PySpark.

Every job is a lazy DataFrame plan built with the DataFrame API, so Catalyst
prunes columns, pushes filters into the Parquet scan and plans the shuffles.
Only HTML extraction runs Python, as Arrow-batched pandas UDFs.
"""

__version__ = "0.1.0"
