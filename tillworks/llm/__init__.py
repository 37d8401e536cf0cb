"""Operators that turn raw documents, pages and embeddings into language-model training data.

Nothing else in the library imports this package. See ``README.md`` in this directory for details.
"""

import sys

from pyspark import cloudpickle

# Lets tasks run these modules on executors that do not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
