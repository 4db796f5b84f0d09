"""Operators that prepare a text corpus for training a language model.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text``. All operators share these rules:

- Texts are never truncated. A null text is treated as empty.
- Extra input columns never affect an operator, even if their names match its output columns.
- An empty corpus produces an empty result with the usual schema.
- Results do not depend on partitioning or row order.

Each operator documents how it handles ties, duplicate rows and null IDs.
"""

import sys

from pyspark import cloudpickle

# Serialize the code with each task, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
