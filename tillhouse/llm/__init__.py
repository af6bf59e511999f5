"""Operators that turn a corpus of documents into training data for language models.

A corpus is a DataFrame with an integer `doc_id` column and a `text` column. Unless documented
otherwise, operators treat null text as empty, process each text in full, and return one result per
input row even if its ID is null or duplicated.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
