"""Jobs that prepare a text corpus for training language models. See README.md in this directory.

Unless documented otherwise, an operator takes a DataFrame with a `text` column and returns all
input rows, including duplicates, with its output columns added. An input column with the same name
as an output column (case-insensitive) is replaced; all others pass through. Empty input produces
empty output.
"""
