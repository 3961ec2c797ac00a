"""Text-corpus operators: cleaning, de-duplicating, scoring and sharding the
documents that a language model is trained on.

Nothing else in the library imports this subpackage.
"""
