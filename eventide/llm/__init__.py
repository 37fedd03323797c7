"""Operators that prepare text corpora for training language models.

Deduplication (exact passages, near copies, embeddings), quality scoring,
benchmark decontamination, secret scanning, chat formatting, web archives, URL
filters and tokenization. Every module holds one operator with a general
interface and the query that applies it to whole tables.
"""
