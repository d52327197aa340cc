"""Corpus preparation for language-model training: profiling, filtering, deduplication and mixing.

Nothing else in the library imports this package. A document table has an integer ``doc_id`` and a ``text`` column.
All operators treat null text as empty, never truncate text, and return an empty result for empty input.
Other columns, regardless of name, are ignored by reports and passed through by filters.
"""

import sys

from pyspark import cloudpickle

# Serialise this package's code with each task, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
