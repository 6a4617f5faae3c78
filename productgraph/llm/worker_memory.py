"""Memory of Python workers, which Spark keeps from one task to the next."""

from __future__ import annotations

import ctypes

import pyarrow as pa


def release_freed() -> None:
    """Give back to the system what earlier tasks of this worker have freed.

    Arrow and the C library keep freed memory for later use.  A worker would
    otherwise hold the peak of the last job while it loads the tables of the next.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)       # glibc only
    if trim is not None:
        trim(0)
