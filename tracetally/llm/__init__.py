"""Text corpus preprocessing for language model training.

``quality``  scores documents with an additive model trained on labels.
``dedup``    removes duplicate passages and finds near-duplicate documents.
``search``   runs nearest-neighbour vector search and detects benchmark contamination.
``lm``       scores documents with a recurrent language model.
``tokens``   encodes and decodes byte-level BPE, and stores token IDs in compact files.
``web``      evaluates URLs against rules, and writes and reads WARC archives.

The operators take DataFrames; :mod:`tracetally.llm.queries` applies each to a folder of tables.
Nothing else in the library depends on this package.
"""
