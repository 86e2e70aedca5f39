"""Operators for preparing text corpora that language models are trained on.

Every operator takes and returns DataFrames and runs as Spark jobs. Intermediate
tables go to the session's shared checkpoint folder, so a lost executor costs a
recomputed task and never a result.
"""

import sys

from pyspark import cloudpickle

# Ship the Python helpers of these modules to workers by value, so that workers
# do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
