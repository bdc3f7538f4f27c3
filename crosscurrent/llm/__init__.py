"""Operators that turn a raw text corpus into training data for language models.

Text operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented
otherwise, they all follow these conventions:

- Null text is treated as empty, and invalid UTF-8 is read as U+FFFD. Texts are never truncated.
- Other columns are never read, regardless of their names. Reports omit them, and operators that
  filter or rewrite documents pass them through unchanged.
- An empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
