"""Marketplace sales and operations analytics on Apache Spark.

The library turns raw, all-text exports of a marketplace (orders, items,
payments, reviews, customers, products, sellers and a category-name
translation) into a typed, key-checked star schema and computes revenue,
fulfilment, customer and delivery metrics over it.  Every job is a Spark
DataFrame plan: the work is partitioned and shuffled by Spark, so the same
code runs on a laptop or a cluster.

Packages:

* ``functions``  column expressions: cleaning text, exact rounding, calendars
* ``sources``    staging readers (Parquet, CSV) and the versioned table store
* ``operators``  typed transforms, key enforcement, checks, ordering, sketches
* ``plans``      the warehouse build, semantic views, reports and exports
* ``streaming``  Structured Streaming versions of the ingest and live tiles
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
