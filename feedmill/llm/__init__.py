"""Prepare text corpora for training language models: filter, deduplicate, tokenise and shard.

Every operator takes a table of documents with the columns ``doc_id`` (bigint) and ``text``.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
