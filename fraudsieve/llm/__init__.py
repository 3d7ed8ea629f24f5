"""Turn a crawl into training data for language models: clean, deduplicate, decontaminate and pack it.

Each module here is one operator on DataFrames, and ``jobs`` applies them to stored tables. ``kernels`` holds
the array code that runs inside their tasks. Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

from fraudsieve import errors

# Send task code along with the tasks, so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(errors)
