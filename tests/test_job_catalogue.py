"""Every job with a run function is listed in the job catalogue."""

import importlib
import inspect
import os
import pkgutil

import waybill.plans
import waybill.streaming

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_every_run_function_is_catalogued():
    with open(os.path.join(ROOT, "JOBS.md"), encoding="utf-8") as f:
        catalogue = f.read()
    missing = []
    for package in (waybill.plans, waybill.streaming):
        for info in pkgutil.iter_modules(package.__path__):
            module = importlib.import_module(f"{package.__name__}.{info.name}")
            for name, fn in inspect.getmembers(module, inspect.isfunction):
                if name.startswith("run_") and fn.__module__ == module.__name__:
                    ref = f"{module.__name__.removeprefix('waybill.')}.{name}"
                    if f"`{ref}`" not in catalogue:
                        missing.append(ref)
    assert not missing, missing
