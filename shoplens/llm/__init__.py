"""Training-data operators: documents in, language-model training data out.

Each module holds one operator over DataFrames; ``jobs`` runs them over a
folder of tables. Nothing outside this package imports it.
"""
