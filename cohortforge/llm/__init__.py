"""Operators for preparing language-model training data from web-scale corpora.

Each module holds one operator as functions over DataFrames; ``jobs`` applies
them to the tables of a corpus folder.  Python workers receive the code of this
package with the job, so it need not be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
