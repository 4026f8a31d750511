"""Preparation of training text for language models: extract, filter, deduplicate and pack.

Documents are DataFrames with an integer `doc_id` and a string `text`. Nothing else in
spindlewatch depends on this package.
"""
