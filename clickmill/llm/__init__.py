"""Text preprocessing for language model training: extraction, filtering, deduplication, mixing and tokenization.

The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Serialise the few functions that tasks call by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
