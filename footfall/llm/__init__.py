"""Text corpus preprocessing for language-model training.

Documents are rows with ``doc_id`` (bigint) and ``text`` columns. Null text is always treated as empty. Reporting
operators read only these two columns; operators that filter or rewrite documents pass other columns through unchanged.
"""
