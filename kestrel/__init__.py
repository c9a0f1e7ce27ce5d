"""kestrel: DataFrame jobs for quote-log features, property graphs, PageRank and text counts.

Every public function takes and returns Spark DataFrames (or a small report of
scalars) and is built from built-in Spark SQL expressions, joins, windows and
aggregates, so Catalyst plans and Tungsten executes all of the work.

Modules:

- ``kestrel.sources``: readers (quote log, accounts, transfers, edge lists,
  user lines, text) with validation and quarantine, and writers.
- ``kestrel.functions``: Column builders (policy code, minute of day,
  tokenisation, text rendering).
- ``kestrel.operators``: reusable DataFrame operators (graph structure,
  customer aggregates and walks, word counts, approximate summaries).
- ``kestrel.plans``: end-to-end jobs (customer features, representative
  records, PageRank, transfer reports, the policy model).
- ``kestrel.streaming``: Structured Streaming versions of the running totals.
- ``kestrel.cli``: command-line entry points (``python -m kestrel.cli ...``).
"""

__version__ = "0.1.0"
