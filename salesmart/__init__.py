"""salesmart: Spark-native cleaning and reporting for an apparel seller's sales feeds.

The package turns three raw text feeds (domestic order lines, export sale
lines and a marketplace price list) into typed tables and publishes revenue,
catalogue and price reports over them.  Every operator is a plain function
over Spark ``DataFrame`` or ``Column`` objects, so Catalyst plans, prunes and
distributes the work; nothing is collected to the driver.

Subpackages
-----------
functions   Column-level parsing and row-wise helpers.
operators   Reusable DataFrame operators (filters, aggregates, top-k,
            keyed deduplication and upserts, approximate sketches).
sources     Readers and writers: feeds, CSV, Parquet, JDBC, datasets kept by batch.
plans       The cleaning jobs, reports, batch jobs and models.
streaming   Structured Streaming versions of the cleaning and report jobs.
"""

__version__ = "0.1.0"
