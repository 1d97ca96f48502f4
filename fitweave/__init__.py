"""fitweave: a Spark-native engine for apparel size data.

The package cleans garment size feeds and catalog exports, builds a size chart
per product, measures how garments fit people, encodes fabric composition,
predicts categories from product titles, groups similar garments and
recommends sizes to shoppers. Every operator is a DataFrame transformation, so
Catalyst plans the work and Spark distributes it.

Layout:

* ``fitweave.sources``   -- readers and writers (parquet tables, CSV, JSON, JDBC)
* ``fitweave.functions`` -- column expressions (text, numbers, material codes)
* ``fitweave.operators`` -- DataFrame -> DataFrame operators
* ``fitweave.plans``     -- end-to-end jobs that read a data folder
* ``fitweave.streaming`` -- Structured Streaming jobs
"""

__version__ = "0.1.0"
