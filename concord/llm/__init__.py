"""Operators for preparing language-model training data.

Each module holds one operator on DataFrames and a thin job of
``(spark, tables_dir)`` that applies it to a whole table:

    language       byte convolutional language identification
    toxicity       nearest labelled examples by TF-IDF cosine
    jaccard        chosen-path join of documents by word shingles
    decontaminate  benchmark passages found within an edit budget
    pieces         sampled SentencePiece segmentation and its decoding
    token_counts   exact token counts through a broadcast table of lengths
    near_vectors   near-duplicate embeddings by sign hashing
    url_filter     URL rules behind a blocked Bloom filter
    quality        ordinal regression on graded ratings
    sharding       hierarchical weighted hash tree
    chat           chat templates proved by reading back
    turns          cheapest repair of the structure of conversations
    negatives      hard negatives by vertical scans of embeddings

``batches``, ``components``, ``grouped``, ``ordered`` and ``sampling`` hold what several of
them share.
"""
