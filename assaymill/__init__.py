"""Spark jobs that load laboratory compound submissions into a warehouse and generate reports.

Each layer builds on the previous ones:

* ``functions``: column expressions.
* ``sources``: I/O for tables, zones and files.
* ``operators``: generic, skew-tolerant DataFrame operators.
* ``plans``: DataFrame transformations for cleaning, reporting and modelling.
* ``jobs`` and ``streaming``: batch and streaming jobs that read from and write to storage.
* ``queries``: each result exposed as a function of a SparkSession and an input data directory.

The optional ``llm`` package prepares text corpora and is not imported by any other layer.
"""

__version__ = "0.1.0"
