"""Text preprocessing for language model training.

Each module contains one operator or its helpers; :mod:`chartferry.llm.jobs` applies them to the
corpus tables. The rest of the library does not depend on this package.

All operators follow the same contract. Empty input produces empty output. Only the specified input
columns affect the result. When input columns are passed through, an output column replaces any
input column with the same name.
"""
