"""Operators for preparing text corpora and embeddings for language-model training."""

import sys

from pyspark import cloudpickle

# Python workers may run where this package is not installed; functions of this
# package and its modules are shipped with the jobs that use them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
