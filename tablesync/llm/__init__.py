"""Operators that turn a crawled corpus into training data.

Documents are rows with ``doc_id`` and ``text``. Unless an operator documents otherwise:

- null text is treated as empty, and text is never truncated;
- ids may be null or duplicated, and each row is evaluated on its own text;
- empty input produces an empty result with the usual schema;
- reports ignore extra columns and filters pass them through, regardless of their names.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
