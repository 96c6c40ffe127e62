"""Text corpus preparation for language-model training.

Each module implements one operator over a table of documents (``doc_id``, ``text`` and any other
columns); :mod:`tickloom.llm.jobs` applies them to a data directory with production settings. The
rest of the library does not depend on this subpackage.
"""
