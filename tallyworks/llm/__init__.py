"""Operators that turn raw documents into training data for language models.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Spark handles aggregations and
joins; NumPy handles numeric work on slices of text within each task. No other part of the library imports this
package.

Unless documented otherwise, null text is treated as empty, a null ``doc_id`` is a valid ID that sorts first,
duplicate rows each produce a result, empty input produces empty output, and extra columns are ignored or passed
through regardless of their names. Texts are always loaded in full, so a task's memory usage is proportional to
its longest text.
"""

from tallyworks.operators.python_rows import register_module_by_value

register_module_by_value(__name__)
