"""netprism: network-flow, clickstream and text analytics as Spark jobs.

The package is a set of plain ``DataFrame -> DataFrame`` operators (``netprism.operators``),
column expressions (``netprism.functions``), readers and writers (``netprism.sources``),
Structured Streaming jobs (``netprism.streaming``) and named queries over the standard
tables (``netprism.plans``).
"""

__version__ = "0.1.0"
