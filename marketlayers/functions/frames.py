"""Row frames for ordered windows."""

from __future__ import annotations

from pyspark.sql import Window, WindowSpec


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Return a frame of all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return a frame of all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Return a whole-partition frame, kept ordered to share a sort with the other two frames."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
