"""Spark analytics for studies that combine a glucose monitor, a wristband and a food diary."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the NumPy kernels by value so executors do not need this package installed. This only works
# if kernels reference the package's functions and classes directly, not as module attributes.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
