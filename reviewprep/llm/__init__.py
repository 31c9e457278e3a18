"""Operators that turn a raw text corpus into training data for language models.

``quality``       score documents with a byte-level convolutional network
``simhash``       cluster near-duplicates by the Hamming distance of their fingerprints
``repeats``       find and remove duplicate passages across the corpus
``mixing``        downsample and upsample sources to their target weights
``token_counts``  count tokens in documents of any length
``packing``       split documents into pieces and pack them into training sequences
``range_join``    cluster embeddings within a cosine threshold of each other
``top_k``         find the top-k inner products for each query vector
``url_filter``    filter URLs with rules and blocklists
``web_archives``  write and read ZIP-packaged WARC archives
``queries``       predefined queries that run all of the above on a directory of Parquet tables

Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so this package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
