"""LLM training data preparation: filtering, deduplication, tokenization and sequence packing.

Operators take a DataFrame with ``doc_id`` and ``text`` and read no other columns unless
documented, so extra columns may have any name. Words are delimited by spaces and ASCII control
characters 9 to 13. See ``README.md`` in this folder for how the operators fit together.
"""

import sys

from pyspark import cloudpickle

from lessonledger import sizing

# Pickle task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(sizing)
