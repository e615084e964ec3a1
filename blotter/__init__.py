"""blotter: Spark-native analysis and classification of time-stamped, geolocated incident reports.

Subpackages:

* ``sources``    -- typed readers for the report tables, curated ingest, CSV/ZIP readers and exports.
* ``functions``  -- Column expressions (strict time parsing, calendar parts, day parts, address type).
* ``operators``  -- reusable DataFrame operators (seeded exact sampling, quantiles, crosstabs,
                    nearest neighbours, kernel density, medoids, classifiers and metrics).
* ``plans``      -- the named analysis jobs, each a function ``(spark, data_dir, ...) -> DataFrame``.
* ``streaming``  -- the incremental, restartable report ingest.
"""

__version__ = "0.1.0"

import sys as _sys

try:
    from pyspark import cloudpickle as _cloudpickle

    # Ship this package's functions with each task by value, so Python workers run them
    # without needing the package installed on their own path.
    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
