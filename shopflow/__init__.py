"""shopflow: clickstream analytics for an online shop, built on Spark.

The library turns raw monthly event exports into clean partitioned Parquet,
computes sales metrics (by brand, category, hour, month and price band), builds
a behavioural profile per user, and segments and compares users with k-means,
cosine similarity and PCA.  Every step is a plain ``DataFrame -> DataFrame``
function, so steps chain with ``df.transform`` and Catalyst plans the work.

Sub-packages:

* ``functions``  column expressions (time parsing, bands, rounding, labels)
* ``operators``  DataFrame transformations (cleaning, metrics, user features,
  vectors, segments, report tables)
* ``sources``    readers and writers (CSV exports, clean Parquet, metrics
  document, segmentation tables)
* ``streaming``  incremental metrics state and the streaming ingest
* ``plans``      the stages of the job and named reports over a data folder
"""

__version__ = "0.1.0"
