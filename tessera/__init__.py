"""tessera: analytics jobs written on the public PySpark DataFrame, SQL,
Structured Streaming and MLlib APIs.

Sub-packages:

* ``sources``   - readers and writers for text logs, delimited files, JSON,
  LibSVM, numeric matrices and edge lists.
* ``functions`` - column expressions (log time parsing, keyed hashing,
  address arithmetic, agent classification).
* ``operators`` - reusable DataFrame operators (range lookups, top-k,
  sessions, descriptive statistics, matrix algebra).
* ``tables``    - versioned Parquet tables with history, corrections and
  time travel.
* ``streaming`` - windowed counts and table-following streams.
* ``ml``        - regression, classification, tuning and model persistence.
* ``images``    - image packing, augmentation, sharding, convolution features,
  data-parallel training and scoring.
* ``plans``     - the end-to-end jobs, each a function of (spark, root) where
  ``root`` is a folder holding one Parquet folder per input table.
"""

__all__ = ["sources", "functions", "operators", "tables", "streaming", "ml", "images", "plans"]
