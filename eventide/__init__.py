"""eventide: event analytics over raw logs with Spark DataFrames and Structured Streaming.

Subpackages: ``sources`` (readers), ``functions`` (Column expressions), ``operators``
(reusable DataFrame operators), ``plans`` (batch jobs over a folder of log tables),
``streaming`` (streaming jobs, state and window operators) and ``sinks`` (writers).
"""

__version__ = "0.1.0"
