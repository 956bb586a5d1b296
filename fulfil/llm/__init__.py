"""Operators that turn raw text into training data for language models.

Each operator has its own module, ``queries`` applies them to a data folder, and ``support``
contains shared utilities. Nothing else in ``fulfil`` depends on this package.
"""

import sys

from fulfil.session import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
