"""Preparing text corpora for language-model training, one Spark job per step.

Modules hold one operator each and take DataFrames; ``queries`` applies them to the tables of one folder.
What Python workers need of this package travels with each task, so executors need not have it installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
