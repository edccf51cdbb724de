"""Operators that turn a text corpus into training data for language models.

Documents are rows with an integer `doc_id` and a `text`. Several operators scan them repeatedly, so
pass a materialized table rather than the result of a shuffle. Nothing else in the library depends
on this subpackage.
"""

import sys

from pyspark import cloudpickle

from lendlake import errors

# Pickle this subpackage by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(errors)
