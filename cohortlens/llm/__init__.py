"""Prepare a text corpus for language-model training: filter, deduplicate, tokenize and store.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise, they handle edge cases as follows.

* Null text is treated as an empty string. Text is never truncated.
* Rows with the same ``doc_id`` are one document, represented by the row with the maximum ``text``.
* A row with a null ``doc_id`` is never compared with other rows, so they cannot alter or remove it.
* Extra columns, regardless of name or value, are ignored by reports and preserved by filters.
* Empty input produces an empty result with the usual schema.
"""
