"""Operators that turn a table of documents into training data for language models.

Nothing else in the library depends on this package.
"""

from tonnewise.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)
