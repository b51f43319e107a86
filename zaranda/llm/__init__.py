"""Operators that prepare text corpora for training language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Operators read only their
documented input columns, so extra columns never affect the result, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
