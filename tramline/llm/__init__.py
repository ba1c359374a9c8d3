"""Operators that prepare a text corpus for training language models.

They take DataFrames and read only their documented columns; extra columns are ignored regardless
of name. See `documents.deduplicate_by_id` for how all operators handle null and duplicate ids.
An empty input produces an empty result with the same output schema.

Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
