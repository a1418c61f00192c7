"""Prepare text corpora for language-model training: scan, filter, deduplicate, mix, tokenize."""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need numpy, pyarrow and xxhash but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
