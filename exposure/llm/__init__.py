"""Preparation of text, web pages and vectors for training language models.

Each module holds one operator on Spark DataFrames; ``queries`` applies them to
the tables of a folder with production parameters.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with the job, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
