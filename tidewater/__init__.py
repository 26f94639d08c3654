"""tidewater: lakehouse ingestion, cleaning, enrichment and publishing on Spark.

Operators are ``DataFrame -> DataFrame`` functions that compose with
``DataFrame.transform``; jobs in :mod:`tidewater.plans` and
:mod:`tidewater.streaming` wire them to sources and sinks.
"""

__version__ = "0.1.0"
