"""Preparation of text corpora for training language models.

Each module holds one operator on DataFrames and the job that applies it to a
whole table: near-duplicate and repeated-passage removal, vector search,
quality filters, licence and URL scans, sharding, source mixing and sampled
subword segmentation.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with the task, so a cluster needs no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
