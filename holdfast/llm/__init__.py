"""Text corpus preprocessing for language model training: filtering, deduplication, tokenization and scoring.

Text operators read the ``doc_id`` and ``text`` columns and are unaffected by any other input column, regardless
of its name. Nothing else in the library depends on this package.
"""
