"""Ship Python task code with the job.

Modules whose functions run inside Spark tasks (pandas UDFs, grouped-map
functions) register themselves here, so their code travels with the task and
executors need no installed copy of this package."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
