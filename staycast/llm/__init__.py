"""Training corpus preparation: scanning, filtering, deduplication, mixing and archiving.

The operators take a DataFrame with ``doc_id`` and ``text``, or with ``page_id``, ``url`` and ``html``.
Extra columns may have any name. They are never read, and functions that return documents pass them
through. Empty input yields empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors need NumPy, pandas and PyArrow installed, but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
