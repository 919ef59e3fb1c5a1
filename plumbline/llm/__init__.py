"""Text preprocessing for LLM training: extraction, filtering, deduplication and packing.

Nothing else in the library imports this package. Its task code is pickled by value and sent to the
executors with each job, so it only needs to be installed on the driver.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
