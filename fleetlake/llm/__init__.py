"""Training-data operators: from raw documents to packed token sequences.

Each module holds one operator over plain DataFrames. ``jobs`` applies them to the tables
of a data folder. Text is never cut or sampled by an operator: every row it is given is
scored, and statistics cover the whole input unless a bound is named in a parameter.
"""
