"""Bot-versus-human analytics for wiki edit streams, built on Spark.

The package turns a recent-changes feed (raw event-stream lines or parsed
edit tables) into labelled edits, timing/size/comment features, Bloom
filters of known bot accounts or edit signatures, a gradient-boosted
classifier, an adaptive serving cascade and the reports that compare them.
Every job is a DataFrame plan or a Structured Streaming query.
"""

__all__ = ["functions", "operators", "sources", "models", "plans", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run inside Python UDFs are shipped to the
# executors by value, so workers need no installed copy of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
