"""carteira: Spark jobs that turn scraped stock-index portfolio snapshots into
typed, day-partitioned tables and analytics over them.

The flow is: archived HTML pages -> raw CSV snapshots -> detail table
(partitioned by day, portfolio type and index) -> aggregate table (totals per
day, type and index), plus batch and streaming analytics over the detail table.
"""

__version__ = "0.1.0"

import sys as _sys

# Python helpers (pandas UDFs, per-page extractors) travel to executors by
# value, so executors need no installed copy of this package.
try:
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, ValueError):
    pass
