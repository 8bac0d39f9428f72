"""skein: DataFrame and Structured Streaming jobs for a tracking and content platform.

Subpackages:
  sources    readers and writers for tables, files, catalogs and stand-in stores
  functions  Column-expression helpers (time labels, text clean-up)
  operators  reusable DataFrame operators (relational, retention, graph, text,
             recommendation, profile cells, evaluation, models)
  streaming  Structured Streaming sources, counts, state and idempotent sinks
  plans      ready-made jobs that bind operators to the platform's tables
"""

__version__ = "0.1.0"
