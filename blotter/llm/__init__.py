"""Text corpus preprocessing for LLM training: filter, deduplicate, redact, tokenize and shard.

Every operator reads ``doc_id`` and ``text``. Unless its docstring says otherwise:

- null text is treated as an empty string, and text is never truncated;
- reports have one row per input row, including duplicate rows and null ids;
- other columns, regardless of name, are ignored by reports and passed through by filters;
- empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
