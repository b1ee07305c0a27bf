"""tessera: analytics jobs on Spark SQL, MLlib and Structured Streaming.

Subpackages:
    sources    readers for Parquet tables and text inputs, and writers
    functions  column expressions (tokens, dates, rounding, bands)
    operators  DataFrame -> DataFrame building blocks (summaries, joins, graph, similarity, ...)
    plans      complete jobs over named tables, one function per job
    streaming  Structured Streaming jobs over growing log directories
"""

__version__ = "0.1.0"
