"""Prepare text for language-model training: filtering, deduplication, scanning, mixing, formatting and packing.

Nothing else in the library depends on this package. See :mod:`forecourt.llm.documents` for the document schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party dependencies but not this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
