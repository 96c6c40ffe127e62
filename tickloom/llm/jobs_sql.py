"""Equivalent DuckDB queries for the corpus jobs that can be expressed entirely in plain SQL."""

EXACT_DUPLICATE_GROUPS = """
WITH folded AS (
    SELECT doc_id,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS content
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER (PARTITION BY content) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER (PARTITION BY content ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(content) AS text_sha256
FROM folded
"""
