"""Campaign response analytics on Spark.

Operators are plain functions from DataFrame to DataFrame (``callwise.operators``),
readers and writers live in ``callwise.sources``, reusable column expressions in
``callwise.functions``, whole jobs over a folder of tables in ``callwise.plans``
and incremental jobs in ``callwise.streaming``.
"""

__version__ = "0.1.0"
