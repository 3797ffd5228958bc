"""kestrel: Spark jobs for messy catalogue exports and keyed order streams.

Sub-packages:

* :mod:`kestrel.functions`: column expressions (number parsing, text, payloads)
* :mod:`kestrel.operators`: DataFrame-to-DataFrame operators
* :mod:`kestrel.sources`: CSV, Parquet and topic readers and writers
* :mod:`kestrel.streaming`: Structured Streaming jobs over topic records
* :mod:`kestrel.plans`: ready jobs over a folder of named tables
"""

__version__ = "0.1.0"
