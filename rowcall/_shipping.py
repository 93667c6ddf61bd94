"""Make the package's code available to Python workers.

Workers import functions by module name.  When this package is installed on
every executor that just works; when it is only on the driver's path (a
checkout, a notebook), its functions are shipped inside the task closures
instead, by value.
"""

from __future__ import annotations

import os
import sys

_registered = False


def _installed() -> bool:
    here = os.path.dirname(os.path.abspath(__file__))
    return any(part in here for part in ("site-packages", "dist-packages"))


def ship_package() -> None:
    """Pickle this package's functions by value unless it is installed."""
    global _registered
    if _registered or _installed():
        return
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules["rowcall"])
    _registered = True
