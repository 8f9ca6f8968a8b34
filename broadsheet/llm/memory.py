"""Release unused native memory to the operating system.

Planning and compiling hundreds of steps, and shipping models to tasks, causes short spikes in native memory
usage. Allocators retain the freed memory in many per-thread pools, where it still counts against the
container's memory limit.
"""

import ctypes
import sys
from contextlib import suppress
from functools import cache

import pyarrow as pa
from py4j.java_gateway import JavaGateway, JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession


def release_free_memory(spark: SparkSession) -> None:
    """Release free memory held by the allocators of this process and the session's JVM, where supported."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
    # The command is unavailable on older JVMs and on other platforms.
    with suppress(Py4JJavaError, PySparkException):
        method, mbean_server, arguments = _trim_command(spark.sparkContext._gateway)
        method.invoke(mbean_server, arguments)


@cache
def _trim_command(gateway: JavaGateway) -> tuple[JavaObject, JavaObject, JavaObject]:
    """Return the method, MBean server and arguments for the JMX equivalent of `jcmd System.trim_native_heap`.

    The method is looked up on the interface because the implementing class is not accessible.
    """
    jvm = gateway.jvm
    arguments = gateway.new_array(gateway.jvm.java.lang.Object, 4)
    arguments[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments[1] = "systemTrimNativeHeap"
    methods = jvm.java.lang.Class.forName("javax.management.MBeanServer").getMethods()
    invoke = next(method for method in methods if method.getName() == "invoke")
    return (
        invoke,
        jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(),
        arguments,
    )
