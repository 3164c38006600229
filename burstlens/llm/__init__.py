"""Operators that prepare a text corpus for training language models.

Documents are rows with ``doc_id`` and ``text`` columns. A *word* is a run of characters other than
space, tab and the line breaks U+000A to U+000D. Each operator documents how it handles nulls,
empty texts, ties and duplicate rows. Operators only read the columns they document, regardless of
how other columns are named, and empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
