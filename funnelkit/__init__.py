"""funnelkit: marketing-attribution and lending-funnel pipelines on Spark.

The package is organised by role:

* ``functions``  - ``Column`` helpers (sentinel nulling, JSON scalars, time math, keys)
* ``sources``    - reading source tables, landing raw feeds, exports and sinks
* ``operators``  - reusable DataFrame operators (ranking, range joins, upsert, checks)
* ``plans``      - the business pipelines composed from the operators
* ``streaming``  - Structured Streaming versions of the feed pipelines
"""

__all__ = ["config", "functions", "sources", "operators", "plans", "streaming"]
