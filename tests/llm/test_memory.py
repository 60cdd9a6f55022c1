"""Test that releasing unused memory reduces a worker's resident set size (RSS)."""

from __future__ import annotations

import mmap
import platform
from pathlib import Path

import pytest

from netweft.llm.memory import release_unused_memory


def resident_bytes() -> int:
    return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="measures the GNU allocator"
)
def test_releases_fragmented_free_memory_to_os():
    blocks = [bytearray(b"x") * 50_000 for _ in range(2_000)]
    blocks[:] = blocks[::-100]
    rss_before = resident_bytes()
    release_unused_memory()
    assert rss_before - resident_bytes() > 50_000_000
