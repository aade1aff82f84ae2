"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise,
null text is treated as empty, each input row produces one output row (including duplicate rows and null ids),
empty input produces empty output, and other columns are never read, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
