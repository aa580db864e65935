"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless an operator states otherwise:

- rows with a null id are dropped, because the output could not reference them;
- null text is treated as an empty string, and text is never truncated;
- empty input produces empty output;
- other columns are ignored, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so this package doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
