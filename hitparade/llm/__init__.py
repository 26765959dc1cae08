"""Text corpus preprocessing for language model training.

``quality``          positive-unlabelled quality classifier
``toxicity``         class-conditional Kneser-Ney models
``language``         language identification with error-correcting output codes
``interpolated_lm``  n-gram scoring with deleted interpolation
``spotsigs``         SpotSigs fingerprinting and matching
``near_duplicates``  Jaccard join of word shingles with adaptive prefix filtering
``repeats``          passage deduplication with prefix-free parsing
``kd_search``        exact top-k inner product search with KD-trees
``mixing``           mixing sources to target weights
``bpe``              speculative byte-pair encoding, and decoding
``alignment``        token alignment between two tokenizers, with merge-path partitioning
``url_filter``       URL allowlists and blocklists with Bloom filter cascades
``filter_audit``     removals under every filter ordering, computed from contingency tensors
``jobs``             predefined jobs that take a session and a directory of tables
``kernels``          array routines that the operators run within a task

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
