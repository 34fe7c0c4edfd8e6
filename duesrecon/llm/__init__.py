"""Preparation of text corpora for language models: filtering, deduplication, mixing, search and
binary output.  Each module holds one operator and the job that applies it to a data folder."""
