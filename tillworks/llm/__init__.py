"""Operators that prepare a text corpus for training a language model.

The rest of the library does not depend on this package. Documents are DataFrames with `doc_id`
and `text` columns; `tillworks.llm.jobs` applies each operator to the tables of a source folder.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
