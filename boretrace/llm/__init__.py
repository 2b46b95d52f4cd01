"""Text corpus preparation for language-model training. The rest of boretrace doesn't depend on it.

``warc``             write web pages to WARC archives and read them back as captures
``filters``          detect languages and filter URLs
``near_duplicates``  cluster documents by SimHash and vectors by cosine similarity
``repeats``          remove duplicate passages
``decontamination``  index a corpus, run phrase searches and detect benchmark contamination
``licenses``         detect license notices referenced or quoted in documents
``importance``       sample documents that resemble a target corpus
``merkle``           compute a corpus's Merkle root and inclusion proofs for its rows
``tokens``           tokenize texts and store the token ids in compressed files
``batching``         pack documents into sequences and assign them to shards
"""
