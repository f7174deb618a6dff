"""Operators that turn crawled pages and raw documents into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Unless an operator documents otherwise, null text
is treated as empty, rows with the same id belong to one document, and a null id is treated as the largest id. Other
columns pass through unchanged, unless an output column of the same name overwrites them. Empty input produces empty
output.
"""
