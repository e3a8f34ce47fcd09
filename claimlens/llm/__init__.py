"""Prepare language model training data from a text corpus.

Nothing else in the library imports this subpackage. It additionally requires ``tokenizers``,
``xxhash`` and ``zstandard`` on the executors.
"""
