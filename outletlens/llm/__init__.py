"""Operators that prepare text corpora for training language models.

Each module is one operator with a general interface, and a function ``(spark, root)`` that
applies it to a whole table of a dataset folder:

==================  ===================================================================
``decontaminate``   documents that repeat passages of evaluation benchmarks
``licenses``        licence names and notices inside files
``neighbours``      approximate nearest neighbours of embedding vectors
``near_duplicates`` groups of near-duplicate documents
``packing``         token sequences of a fixed length cut from the concatenated corpus
``token_totals``    token counts by source and language, kept up to date by deltas
``web_archive``     writing and reading compressed web archives
``line_dedup``      near-duplicate lines, of which one each stays
``language``        the language of a text
``chat_format``     chat records of several layouts turned into training text
``fill_in_middle``  texts rearranged for learning to fill in what is missing
``subwords``        SentencePiece ids of texts, and texts of ids
``collocations``    phrases whose words come together more often than by chance
==================  ===================================================================
"""
