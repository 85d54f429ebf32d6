"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this subpackage. Its code is pickled by value and shipped with each
job, so executors need its third-party dependencies but do not need the library itself installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
