"""Operators for preparing language-model training text from web documents.

Each module holds one operator with its general interface and a job of ``(spark, base)`` that
applies it to a folder of tables: ``documents`` (doc_id, text, ...), ``pages`` (page_id, url,
html), ``benchmark`` (item_id, text) and ``labels`` (doc_id, quality, toxic).
"""
