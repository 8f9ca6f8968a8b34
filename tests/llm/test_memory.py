import ctypes
import re
from pathlib import Path

from broadsheet.llm.frames import Workspace

# Blocks this small come from the allocator's pools. Every 16th block stays allocated so the pools cannot shrink.
BLOCK_BYTES = 64 << 10
BLOCKS = 4096
KEPT_ONE_IN = 16


def get_anonymous_rss_bytes(pid: int | str) -> int:
    return (
        int(re.search(r"RssAnon:\s+(\d+)", Path(f"/proc/{pid}/status").read_text())[1])
        << 10
    )


def measure_memory_released_by_step(spark, pid, allocate, fill, free) -> int:
    with Workspace() as workspace:
        workspace.table(spark.range(1, numPartitions=1))
        blocks = [allocate(BLOCK_BYTES) for _ in range(BLOCKS)]
        retained_blocks = set(blocks[::KEPT_ONE_IN] + blocks[-1:])
        for block in blocks:
            fill(block)
        for block in set(blocks) - retained_blocks:
            free(block)
        rss_before = get_anonymous_rss_bytes(pid)
        workspace.table(spark.range(1, numPartitions=1))
        released_bytes = rss_before - get_anonymous_rss_bytes(pid)
    for block in retained_blocks:
        free(block)
    return released_bytes


def test_workspace_step_releases_freed_python_memory(spark):
    libc = ctypes.CDLL(None)
    libc.malloc.restype, libc.free.argtypes = ctypes.c_void_p, [ctypes.c_void_p]
    released_bytes = measure_memory_released_by_step(
        spark,
        "self",
        libc.malloc,
        lambda address: ctypes.memset(address, 1, BLOCK_BYTES),
        libc.free,
    )
    assert released_bytes > BLOCKS * BLOCK_BYTES / 2


def test_workspace_step_releases_freed_jvm_native_memory(spark):
    jvm_platform = spark._jvm.org.apache.spark.unsafe.Platform
    pid = spark.sparkContext._gateway.proc.pid
    allocate = jvm_platform.allocateMemory
    fill = jvm_platform.setMemory
    free = jvm_platform.freeMemory
    released_bytes = measure_memory_released_by_step(
        spark, pid, allocate, lambda address: fill(address, 1, BLOCK_BYTES), free
    )
    assert released_bytes > BLOCKS * BLOCK_BYTES / 2
