"""The package that Spark hands to the executors' Python workers."""

import subprocess
import sys

from pyspark import SparkFiles

from eventide.session import ship_package


def test_workers_can_import_every_part(spark):
    ship_package(spark)
    # A Python process of its own that has the shipped archive and nothing else of the library.
    code = ("import importlib, sys, zipfile; archive = sys.argv[1]; sys.path.insert(0, archive); "
            "names = [n[:-3].replace('/', '.').removesuffix('.__init__') for n in zipfile.ZipFile(archive).namelist()]; "
            "print(len([importlib.import_module(n) for n in names]))")
    done = subprocess.run([sys.executable, "-I", "-c", code, SparkFiles.get("eventide.zip")], capture_output=True, text=True)
    assert done.returncode == 0, done.stderr
    assert int(done.stdout) > 20
