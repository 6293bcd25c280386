"""Operators that turn a corpus of documents into training data for language models.

Every operator takes a DataFrame with an integer ``doc_id`` and a string ``text``. Unless its own
docstring says otherwise:

* null text is treated as an empty string, and text is never truncated;
* every input row produces an output row, including duplicates and rows with a null ``doc_id``;
* empty input produces an empty result with the usual schema;
* other columns are never read, so they may have any name.
"""
