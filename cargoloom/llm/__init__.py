"""Text preprocessing for language model training: document quality scoring, cleaning, mixing and tokenization.

Operators take a DataFrame with a string column `text` and, where documented, a long `doc_id`, a
`lang` or a `source`. Operators that add columns preserve the input columns, overwriting any with
the same name as an output column. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
