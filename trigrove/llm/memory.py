"""Memory of Python workers between tasks.

Spark keeps a worker for later tasks, beside the executor's own memory. What a task
has freed stays with the worker's allocators, often more than it still uses.
"""

from __future__ import annotations

import ctypes

import pyarrow as pa


def release_memory() -> None:
    """Give freed memory back to the system, where the C library can."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)
