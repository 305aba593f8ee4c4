"""Text-corpus operators: cleaning, deduplicating, mixing, counting and storing training documents.

Each module holds one operator that takes and returns DataFrames; ``jobs``
applies them to the ``documents``, ``pages``, ``embeddings`` and ``benchmark``
tables of a data folder.
"""
