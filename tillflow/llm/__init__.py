"""Operators that prepare a text corpus for language model training.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless documented otherwise, an operator preserves all
input rows and columns and adds its output columns, overwriting any with the same name. Null text is treated as empty.
Ids may be null or duplicated; each row is treated as a separate document. Empty input produces an empty result.
"""

from pyspark import cloudpickle

import tillflow

# Pickle this package by value, so executors need its dependencies installed but not the package itself.
cloudpickle.register_pickle_by_value(tillflow)
