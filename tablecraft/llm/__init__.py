"""Preparing text corpora for training language models.

Each module is one operator over tables of documents, pages or
conversations: near-duplicate groups, contamination by test sets, secrets,
toxicity, token encoding and files, web archives and shards.

Functions of this package that run inside tasks travel with the task, so
executors need the libraries they use but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
