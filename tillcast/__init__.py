"""Revenue analytics and forecasting for retail chains on Apache Spark.

The package is layered, and each layer depends only on those listed above it:

* ``functions``: column expressions.
* ``sources``: readers, writers and shared scratch storage.
* ``operators``: DataFrame transformations parameterized by column name.
* ``models``: distributed training and scoring.
* ``plans`` and ``streaming``: batch and streaming jobs over the retail chain's tables.
"""

__version__ = "0.1.0"
