"""Regression learners. All are fitted to ln(1 + label), since prices vary multiplicatively.

Each model family is a module with `prepare`, which precomputes data shared by all fits on the same
training sets, and `fit`, which returns a self-contained model that scores raw feature columns.
"""
