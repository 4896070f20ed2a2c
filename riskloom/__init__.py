"""riskloom: distributed credit-risk data preparation, modelling and monitoring on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions shipped to Python workers (pandas UDFs, grouped maps) are pickled
# with their code, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
