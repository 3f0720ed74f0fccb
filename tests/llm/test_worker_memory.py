import re
import subprocess
import sys

import pyarrow as pa
import pytest

from tests.llm.rows import prose

# Runs in a process of its own, since memory of other tests would blur the figures.
SCRIPT = """
import re, sys
import pyarrow as pa
from pyspark.sql import functions as F
from clickpulse.llm import minmax_hash

def private_mb():
    return int(re.search(r"Anonymous:\\s+(\\d+)", open("/proc/self/smaps_rollup").read())[1]) / 1024

functions = []
class Recorded:
    def asNondeterministic(self): return lambda text: text
F.arrow_udf = lambda function, kind: functions.append(function) or Recorded()
minmax_hash.signatures("text"), minmax_hash.shingle_sets("text")

def run(path):
    for function in functions:
        with open(path, "rb") as file:
            for batch in pa.ipc.open_stream(file):
                function(batch.column("text"))

run(sys.argv[1])  # fills the tables that stay
before = private_mb()
run(sys.argv[2])
run(sys.argv[2])
print("kept", private_mb() - before)
"""


@pytest.mark.skipif(sys.platform != "linux", reason="reads /proc")
def test_batches_leave_little_memory_behind(tmp_path):
    text = " ".join(prose(i, 400) for i in range(20))
    for name, rows in (("few", 10), ("many", 7000)):
        batch = pa.record_batch([pa.array([text[i : i + 3000] for i in range(rows)])], ["text"])
        with pa.OSFile(str(tmp_path / name), "wb") as file, pa.ipc.new_stream(file, batch.schema) as out:
            out.write_batch(batch)
    command = [sys.executable, "-c", SCRIPT, tmp_path / "few", tmp_path / "many"]
    out = subprocess.run(command, capture_output=True, text=True, check=True, timeout=120).stdout
    assert float(re.search(r"kept (\S+)", out)[1]) < 12
