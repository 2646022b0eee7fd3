"""walletlens: wallet analytics over EVM chain data, as Spark DataFrame jobs.

Subpackages:

- ``functions``: column helpers (256-bit amounts, block cutoffs, address rules).
- ``sources``: readers of raw tables and extracts, writers and the table store.
- ``operators``: DataFrame-in, DataFrame-out business logic (ownership, flows,
  attributes, labels, scores, audiences, overlap, profiles, reports, checks).
- ``plans``: jobs that read the raw tables under one folder and compose operators;
  each takes ``(spark, root)`` and returns a DataFrame.
- ``streaming``: Structured Streaming versions of the continuous jobs.
"""

AS_OF_DEFAULT = "2026-03-01 00:00:00"
