"""trestle: Spark-native analytics for infrastructure asset inventories.

Highway bridges are the worked example. Raw exports and structured inventory
submissions flow through bronze, silver and gold layers; the gold layer carries
a configurable additive risk score and a local-currency cost, and a family of
DataFrame queries answers questions about structural risk, inspection workload,
condition and investment.

Sub-packages:

* ``functions``  - column expressions (lenient integer parsing, inspection
  calendar arithmetic, risk scoring).
* ``operators``  - table-agnostic ``DataFrame -> DataFrame`` operators
  (column cleaning, checked broadcast lookups, record history, profiling,
  ordered prefix sums, top-k).
* ``sources``    - readers and writers (tables, CSV, stored layers, raw export
  lines).
* ``plans``      - the bridge pipeline and its questions, each a function of
  ``(spark, source_dir)`` returning a DataFrame.
* ``streaming``  - Structured Streaming versions of ingestion, upsert and
  alerting.
"""

__version__ = "0.1.0"
