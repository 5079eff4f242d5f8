"""Prepare a text corpus for language-model training: filtering, deduplication, mixing and storage.

The rest of the library does not depend on this package. Its operators follow these conventions:

- Input columns pass through regardless of their names. If one has the same name as an output
  column, the output column replaces it.
- Every row is treated as a separate document, including rows with a null or duplicate id.
- Empty input produces an empty result with the usual schema.
- Intermediate tables are written under ``spark.checkpoint.dir``, so losing an executor only costs a retry.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need numpy and PyArrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
