"""Text preprocessing for language model training: extraction, filtering, deduplication, counting and packing.

Operators take ``documents`` with ``doc_id`` and ``text``, or ``pages`` with ``page_id``, ``url`` and ``html``.
They read only their documented columns, so extra columns can have any name, and filter operators
return every column unchanged. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
