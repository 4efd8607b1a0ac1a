"""Text corpus preprocessing for language model training: filtering, deduplication, tokenization and packing.

Operators take a DataFrame with ``doc_id`` and ``text``, or with ``page_id`` and ``url`` or ``html``.
Nothing else in the library depends on this package. See ``README.md`` in this directory.
"""
