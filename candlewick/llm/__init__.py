"""Text corpus preparation for language model training: filtering, scanning, mixing and tokenization.

Unless documented otherwise, operators preserve all input columns, regardless of name. An input
column with the same name as an output column is overwritten.
"""
