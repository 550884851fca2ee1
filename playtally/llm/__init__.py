"""Text preprocessing for language-model training: filtering, deduplication, token counts, packing and archives.

The operators take a DataFrame with ``doc_id`` and ``text`` columns, or ``page_id``, ``url`` and ``html`` for web
pages. Operators that add columns overwrite existing columns of the same name and preserve all others.
"""
