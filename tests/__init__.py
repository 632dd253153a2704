"""Library tests. The package is pickled by value so that test doubles can run on executors."""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
