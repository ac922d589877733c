"""Text preprocessing for language-model training: identification, filtering, deduplication, search and tokenization.

Operators take DataFrames and read only the columns they specify, usually ``doc_id`` and ``text``.
Other columns are ignored regardless of name, and empty input produces empty output.
"""
