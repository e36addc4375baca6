"""Ready-to-run jobs over a directory of `<table>.parquet` datasets.

Every query takes `(spark, data_dir)` and returns a DataFrame. Queries that publish tables write to a new warehouse
under `spark.checkpoint.dir`. Each module has a companion `<module>_sql.py` with the equivalent DuckDB SQL.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def get_available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by `<module>.<function>`."""
    names = [
        module.name
        for module in pkgutil.iter_modules(__path__)
        if not module.name.endswith(("_sql", "inputs"))
    ]
    modules = {name: importlib.import_module(f"{__name__}.{name}") for name in names}
    return {
        f"{module_name}.{name}": function
        for module_name, module in modules.items()
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
