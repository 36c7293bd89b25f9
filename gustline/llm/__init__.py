"""Operators that prepare text corpora for language-model training. See README.md in this folder.

Nothing else in gustline imports this package, so it can be left out of an installation.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need gustline installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
