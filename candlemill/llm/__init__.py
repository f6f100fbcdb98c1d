"""Text corpus preprocessing for language model training.

Document operators read ``doc_id`` and ``text`` and follow these conventions:

- Null text is treated as an empty string, and text is never truncated.
- Rows with a null id can't be referenced and are dropped.
- Empty input produces empty output.
- Extra columns never cause name collisions. Operators that return documents pass them through,
  and update ``n_chars`` when they modify the text.

Each operator documents how it handles ties and duplicate rows.
"""

from candlemill.operators.kernels import register_pickle_by_value

register_pickle_by_value(__name__)
