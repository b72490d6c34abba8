"""A bounded cache for what Python workers look up again and again.

Spark hands the same worker to many tasks, and an executor runs several workers, so
each must hold little for as long as it lives.
"""

from __future__ import annotations


class Recent(dict):
    """A mapping of about ``size`` entries, with the ``size`` before them in ``older``.

    ``make_room`` is called before entries are added. What is still in use then moves
    back from ``older``, and only what was not asked for lately is lost.
    """

    def __init__(self, size: int) -> None:
        self.size, self.older = size, {}

    def make_room(self) -> None:
        """Turn the entries into the older ones if there are ``size`` of them."""
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
