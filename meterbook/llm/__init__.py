"""Text corpus preparation for language model training: filtering, deduplication, mixing and output.

Nothing else in meterbook depends on this package. Its operators take and return DataFrames, and checkpoint
intermediate results to the shared directory set by `spark.checkpoint.dir`, so losing an executor only
requires rerunning its active tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need numpy, pyarrow and tiktoken installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
