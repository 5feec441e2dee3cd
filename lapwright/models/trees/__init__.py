"""Regression trees trained on histograms aggregated by Spark, following PLANET (Panda et al., 2009).

MLlib's trees cache a value for every one-hot slot of every lap and load the whole ensemble on every executor. Here each
lap stores one code per categorical predictor, regardless of cardinality, and an ensemble is stored as a table of splits.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
