"""Text preprocessing for language-model training: scoring, deduplication, decontamination, sanitisation and packing.

Task code is pickled by value, so executors need only the third-party dependencies installed, not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
