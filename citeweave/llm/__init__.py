"""Text corpus preprocessing for language model training.

Operators take and return DataFrames. They read only their documented columns, such as ``doc_id``
and ``text``, so additional columns may have any name. Null text is treated as empty, and empty
input produces an empty result. Nothing else in the library depends on this package.
"""
