"""Operators that prepare text corpora for training language models.

Each module holds one operator as a function from DataFrames to a DataFrame and, at its
end, a ``run`` function of (spark, folder of tables) that applies it to its whole table.
"""
