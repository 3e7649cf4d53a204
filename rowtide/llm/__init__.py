"""Text corpus preprocessing for language model training: filtering, deduplication, cleaning and tokenisation.

Operators take a DataFrame of documents with an integer `doc_id` and a string `text`. Unless documented otherwise:

- There is one output row per input row, so duplicate rows get identical results and empty input gives empty output.
- Null text is treated as an empty string, and rows with a null id are processed like any other.
- Documents are processed whole. Task memory is bounded by a few megabytes of text, or by the task's longest document.
- Other columns pass through, except that a result column replaces an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
