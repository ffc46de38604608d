"""Run a job by name: ``python -m quarry JOB ROOT [--show N] [--out PATH] [--master URL]``.

``JOB`` is any public function of ``quarry.plans`` taking ``(spark, root)``; ``ROOT`` is the
folder holding the input Parquet tables. ``--list`` prints the job names with one line on each.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

import quarry.plans
from quarry.session import build_session


def jobs() -> dict[str, object]:
    found = {}
    for mod in pkgutil.iter_modules(quarry.plans.__path__):
        module = importlib.import_module(f"quarry.plans.{mod.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m quarry")
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("--list", action="store_true")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out", help="write the result as Parquet to this new folder instead of showing it")
    parser.add_argument("--master")
    args = parser.parse_args()
    registry = jobs()
    if args.list or not args.job:
        width = max(len(name) for name in registry)
        for name in sorted(registry):
            summary = (inspect.getdoc(registry[name]) or "").split("\n")[0]
            print(f"{name:<{width}}  {summary}")
        return
    spark = build_session(args.master)
    result = registry[args.job](spark, args.root)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
