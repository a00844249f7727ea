"""tablewright: turn raw play logs, song catalogues and arrival records into
query-ready star schemas, keyed lookup tables and a partitioned data lake,
using only Spark DataFrames, Spark SQL and Structured Streaming.

Sub-packages:

* ``functions`` - column expressions (epoch conversions, calendar parts,
  hashed keys, exact decimals, code-label parsing).
* ``sources``   - declared schemas and readers for log trees, CSV folders,
  drifting monthly files and label files.
* ``operators`` - reusable table operators: conforming to a typed spec,
  keyed merges, consecutive ids, matching, top-k, sinks and checks.
* ``plans``     - the table builders, loads and queries built from them.
* ``streaming`` - incremental loads driven by newly arrived files.
"""

__version__ = "0.1.0"
