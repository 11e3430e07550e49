"""Preparation of text corpora for training language models: quality scoring,
near-duplicate and repeated-passage removal, benchmark decontamination, secret
detection, packing, page extraction, URL filtering and vector search.

Each module holds one operator; ``queries`` applies them to a folder of tables.
"""
