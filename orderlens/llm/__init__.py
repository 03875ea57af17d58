"""Operators that prepare a document corpus for language model training.

Each operator reads only its documented columns, so extra columns never cause name conflicts.
``doc_id`` is the document key: rows with a null key are dropped, and rows that share a key are
deduplicated (see ``corpus.documents``). Empty input produces an empty result with the usual
schema. Operators scan their input more than once, so pass them materialized tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
