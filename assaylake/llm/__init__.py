"""Operators that turn web pages and raw documents into training data for language models.

A document table has an integer ``doc_id`` column and a ``text`` column. IDs may be duplicated or
null. Columns added by an operator overwrite input columns of the same name, and all other columns
pass through unchanged. Empty input produces an empty result with the usual output schema.

The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
