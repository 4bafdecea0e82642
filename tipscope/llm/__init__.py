"""Operators that turn a table of documents into training data for language models.

``language``      language identification
``toxicity``      toxicity scoring
``line_dedup``    reversible removal of lines duplicated across many documents
``simhash``       near-duplicate clustering
``fingerprints``  compact sketches for detecting changed paragraphs between two versions
``neighbours``    nearest-neighbour search over embeddings
``mixing``        upsampling and downsampling documents to match target source weights
``packing``       packing whole documents into fixed-length sequences
``token_store``   on-disk token id storage with succinct document boundaries
``sharding``      splitting into contiguous, equal-sized shards

``queries`` applies each of them to a data folder. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
