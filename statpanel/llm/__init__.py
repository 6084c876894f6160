"""Prepare a text corpus for training language models: filter, deduplicate, tokenize and pack it.

The operators take a DataFrame with ``doc_id`` and ``text``. Those that add columns overwrite any
input column of the same name and preserve the rest. Nothing else in the library imports this
package.
"""
