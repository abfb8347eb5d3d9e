"""tillstar: a retail sales warehouse built from Spark DataFrame jobs.

Raw extracts of a store chain's transactional system are read with fixed
schemas, rows that break the source rules are quarantined, the clean source
is loaded into a star schema (calendar, product, branch, customer and
employee dimensions around a sales fact), product categories keep Type 2
history, and dashboard reports are computed over the published star.

Modules:

- ``tillstar.sources``: fixed schemas, reading and conforming raw tables,
  source intake with quarantine, and table writes (append, insert-if-absent,
  load-if-empty, clustered layout).
- ``tillstar.functions``: column expressions (money, calendar, labels).
- ``tillstar.operators``: table operators (surrogate keys, tiles, checks,
  de-duplication, key lookup, snapshots and deletes).
- ``tillstar.plans``: the warehouse jobs (star build and load, SCD2 history,
  reports, dashboard refresh).
- ``tillstar.streaming``: Structured Streaming ingestion of orders, order
  lines and product changes.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
