"""Preparing text and vectors for training language models.

Each module holds one operator on DataFrames and a ``run_*`` job that applies it to the
tables of a folder:

- ``token_files``      token ids in a Huffman-coded file format
- ``decontamination``  benchmark passages found inside documents
- ``near_duplicates``  groups of documents that share most of their word pairs
- ``repeated_passages`` long passages that an earlier document already holds
- ``shared_lines``     blocks of lines that an earlier document already holds
- ``language``         language of each text
- ``quality``          quality of each text, line by line
- ``mixing``           order in which sources are interleaved
- ``toxicity``         toxicity of each text
- ``periodic_runs``    stretches that repeat the same few words over and over
- ``neighbours``       nearest vectors
- ``vector_codes``     short codes for vectors
- ``url_filter``       which page addresses to keep
"""
