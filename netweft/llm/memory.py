"""Reduce Python worker memory usage between pipeline steps.

Workers are reused across tasks, and the Arrow and libc allocators retain freed memory. Unless it
is released, each allocator stays at its peak usage for the rest of a long-running job.
"""

from __future__ import annotations

import ctypes
import platform

import pyarrow as pa


def release_unused_memory() -> None:
    """Return the memory that this process has freed to the operating system."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)
