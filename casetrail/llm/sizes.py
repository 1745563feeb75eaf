"""Join sides whose size is measured before they are broadcast."""

from __future__ import annotations

from casetrail.session import BROADCAST_ROWS, small_side

__all__ = ["BROADCAST_ROWS", "small_side"]
