"""Text corpus preparation for LLM training: filtering, deduplication, sanitization, mixing and encoding.

Documents must have ``doc_id`` and ``text`` columns. Operators that return the input rows preserve all other
columns, regardless of name, unless an output column with the same name overwrites one.
"""
