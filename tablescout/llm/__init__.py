"""Text corpus preprocessing for language model training.

The operators take documents with an integer ``doc_id`` and a ``text`` column, and follow these conventions:

- Null text is treated as an empty string, and empty input produces empty output.
- Documents are identified by the composite key (``doc_id``, ``text``), so ids may be null or duplicated.
- Other columns pass through unchanged, unless an output column of the same name overwrites them.
"""
