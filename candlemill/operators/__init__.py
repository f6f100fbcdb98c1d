"""DataFrame-to-DataFrame transformations.

Unless documented otherwise, an operator expects valid bars: rows with ``symbol``, ``ts``, a unique
``bar_id`` and finite, positive ``open``, ``high``, ``low``, ``close`` and ``volume``. Each distinct
symbol value, including null, is a separate series, ordered by ``ts`` and then ``bar_id``.
"""
