"""Prepare text corpora for language-model training.

Nothing else in the library depends on this package. Its operators take a DataFrame with
``doc_id`` and ``text``, and share these rules:

- Null text is treated as an empty string, and text is never truncated.
- Every row is a document, even if its ``doc_id`` is null or duplicated.
- A column that an operator adds replaces an input column of the same name.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need only its third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
