"""Operators that turn crawled pages and documents into training data for language models.

``page_text``       main text extraction from web pages, using per-host template detection
``quality``         quality rules weighted by weak supervision
``languages``       language identification
``near_copies``     near-duplicate document clustering
``passages``        passage-level deduplication
``secret_scan``     detection and redaction of credentials
``language_model``  log probabilities under a maximum-entropy model
``mixing``          source sampling to match target weights
``packing``         token sequence packing to reduce padding
``neighbours``      exact top-k vector search
``queries``         predefined queries that run each operator on a directory of input tables

Documents have an integer ``doc_id`` column and a ``text`` column. The rest of the library does not
depend on this package.
"""
