"""Functions that run in Python tasks are shipped by value: a process that
cannot import this package can still load and run them."""

import subprocess
import sys
import tempfile

from pyspark import cloudpickle

from tabulary.operators.folds import next_rate


def test_task_functions_load_without_the_package(tmp_path):
    blob = tmp_path / "fn.pkl"
    blob.write_bytes(cloudpickle.dumps(next_rate))
    code = ("import pickle, sys; sys.path = [p for p in sys.path if p not in ('', '.')]; "
            "f = pickle.load(open(sys.argv[1], 'rb')); print(f(520, -10, 500), f(1001, 50, 500))")
    out = subprocess.run([sys.executable, "-c", code, str(blob)], cwd=tempfile.mkdtemp(prefix="ship-", dir="/tmp"),
                         capture_output=True, text=True, timeout=120, env={"PATH": "/usr/bin:/bin"})
    assert out.returncode == 0, out.stderr
    assert out.stdout.split() == ["500", "1502"]
