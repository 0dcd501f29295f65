"""Preparation of training data for language models: cleaning, deduplication,
tokenising, packing and chat formatting of document tables, as Spark jobs."""
