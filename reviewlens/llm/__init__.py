"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames: near-duplicate detection on
fingerprints (``simhash``) and vectors (``embeddings``), exact repeats
(``substrings``), test-set leaks (``leaks``), language (``language``), quality
(``quality``), licences (``licenses``), source mixing (``mixing``), token
totals (``token_totals``), training shards (``shards``), differences between
sources (``divergence``), hard negatives (``negatives``) and SentencePiece ids
(``pieces``).  ``jobs`` applies them to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Functions of this sub-package travel to the Python workers by value, so jobs
# also run where the package is installed on the driver only.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
