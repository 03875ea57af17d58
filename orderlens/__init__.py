"""Sales and profit analytics over order lines, on Spark.

Each layer depends only on those before it: ``functions`` (column expressions), ``operators``
(generic DataFrame transformations), ``sources`` (readers and writers), ``plans`` and ``models``
(the named analyses), ``jobs`` and ``streaming`` (which persist results), and ``queries`` and
``cli`` (the entry points).
"""

__version__ = "0.1.0"
