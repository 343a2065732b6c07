"""Operators that prepare a text corpus for training language models.

Documents are rows with ``doc_id`` and ``text`` columns. Words are delimited by ASCII whitespace. Unless an
operator documents otherwise, null text is treated as empty, empty input produces empty output, extra columns are
passed through, and output columns overwrite input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
