"""Corpus preparation for language model training: filtering, deduplication, mixing, tokenization and search.

Operators take a DataFrame of documents, with a ``text`` column and usually an integer ``doc_id``, and return the same
rows with columns added. Unless documented otherwise, all operators follow these rules:

* Other columns pass through regardless of name, except that an added column overwrites one with the same name.
* Null text is treated as empty. Texts are never truncated.
* Duplicate rows are treated as separate documents, and each produces its own output row.
* Empty input produces an empty result with the usual schema.

Nothing outside this subpackage imports it.
"""
