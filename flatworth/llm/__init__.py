"""Operators that prepare a text corpus for language model training. Nothing else in the library imports them.

A corpus is a DataFrame with an integer `doc_id` and a `text` column; null text is treated as empty. Functions named
`with_...` preserve all rows (including duplicates) and columns, but overwrite any column named like their output.
Other functions read only their documented columns. `queries` applies each operator to the tables in a data directory.
"""
