"""Training-data operators: filters, deduplication, language, privacy and tokens.

Each module holds one operator with a general interface over DataFrames; ``jobs`` applies
them to a folder that holds ``documents``, ``pages``, ``benchmark`` and ``labels``.
"""
