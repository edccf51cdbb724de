"""Release unused native memory from the driver processes of long-running jobs.

Model fitting and plan compilation cause brief memory spikes. Allocators retain the freed memory
off-heap, where it still counts toward the container's memory limit.
"""

import ctypes
import platform

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

_TRIM_COMMAND = "systemTrimNativeHeap"


def _trim_jvm(spark: SparkSession) -> str | None:
    """Run `jcmd <pid> System.trim_native_heap` via JMX. Return its output, or None if unsupported."""
    jvm = spark._jvm
    # Use reflection: the implementing class isn't public, so Py4J can't resolve the method.
    methods = jvm.java.lang.Class.forName("javax.management.MBeanServer").getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    arguments = spark.sparkContext._gateway.new_array(jvm.java.lang.Object, 4)
    arguments[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments[1] = _TRIM_COMMAND
    mbean_server = jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
    try:
        return invoke_method.invoke(mbean_server, arguments)
    except (Py4JJavaError, PySparkException):
        return None


def release_freed_memory(spark: SparkSession) -> None:
    """Release memory freed by Python and the driver JVM to the OS, where supported."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)
        _trim_jvm(spark)
