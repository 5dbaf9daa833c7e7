"""eventide: clickstream sessions, time-spent rollups, validated file ingest,
typed JSON records and stream relays, written on Spark's DataFrame, SQL and
Structured Streaming APIs.

Subpackages:

* ``functions``  - column expressions (time parsing, session keys, JSON records)
* ``sources``    - readers for tables, files, CSV, text and JSON
* ``operators``  - DataFrame -> DataFrame building blocks (sessions, joins, ingest)
* ``plans``      - whole jobs and table-level queries built from the operators
* ``streaming``  - Structured Streaming sources, sinks and stream jobs
"""

__version__ = "0.1.0"

# Functions handed to applyInPandas / mapInPandas are shipped to the Python
# workers by value, so executors need no installed copy of this package.
try:
    import sys as _sys

    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except Exception:  # an older cloudpickle without by-value registration
    pass
