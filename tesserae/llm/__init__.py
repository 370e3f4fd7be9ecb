"""Operators that turn raw documents into training data for language models.

Each module holds one operator as functions from DataFrame to DataFrame;
``jobs`` applies them to the workspace tables.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel with the job, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
