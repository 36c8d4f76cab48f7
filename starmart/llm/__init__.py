"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Unless documented otherwise, an operator returns one row per input row, with its output columns appended to the input
columns. An output column overwrites an input column of the same name; no other names are reserved. Null text is
treated as empty, and ids may be null or duplicated.
"""
