"""Operators that turn a text corpus into training data for a language model.

Nothing else in the library depends on this package. Documents are rows with a long ``doc_id``
and a string ``text``. Task code is pickled by value and shipped with each job, so executors need
only NumPy, PyArrow, xxhash and tokenizers.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
