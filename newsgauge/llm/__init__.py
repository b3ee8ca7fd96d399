"""Turn a corpus of article texts into training data for language models.

Each operator selects only the columns it needs, so extra columns cannot cause name collisions. The
rest of the library does not depend on this package. See its README.md for the operators.
"""
