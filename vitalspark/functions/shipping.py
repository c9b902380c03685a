"""Shipping the few Python-side functions (pandas UDFs, stream state) to workers.

Functions defined in a module are pickled by reference and need the package
installed on every executor. Registering a module here pickles its functions
by value instead, so jobs also run where only the driver has the package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
