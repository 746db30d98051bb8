"""Release unused memory to the OS from long-lived Python processes, such as reused Spark workers."""

import ctypes
import sys

import pyarrow as pa

# malloc_trim is glibc-only. Unless it is called, glibc retains most of the memory freed by NumPy and the tokenizer.
_MALLOC_TRIM = (
    getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
)


def release_unused() -> None:
    """Release unused pages held by the Arrow memory pool and the C allocator."""
    pa.default_memory_pool().release_unused()
    if _MALLOC_TRIM:
        _MALLOC_TRIM(ctypes.c_size_t(0))
