"""linesmith: line-oriented text, graph and delay-queue jobs as Spark DataFrame operators.

The package turns raw text lines into typed tables, removes duplicates, aggregates by key,
numbers rows in a global order, joins tables and edge lists, releases delayed items and expands
timer schedules, in batch and with Structured Streaming.

Layout:

- ``sources``: text and table readers, tab-separated writers.
- ``functions``: column expressions shared by the operators (validation, field slicing).
- ``operators``: ``DataFrame -> DataFrame`` building blocks (filters, parsers, aggregates,
  ordering, joins, graph traversal, timing).
- ``plans``: complete jobs over named tables or folders, one function per report or job.
- ``streaming``: Structured Streaming versions of the jobs that must stay current.
"""

__version__ = "0.1.0"
