"""Reading text folders and writing tab-separated results (one header over many files).

File contents are made up for the tests, with malformed lines on purpose.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from linesmith.plans import jobs


def _folder_with(files: dict[str, bytes]) -> str:
    folder = tempfile.mkdtemp(prefix="linesmith-text-")
    for name, data in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(data)
    return folder


def test_failed_jobs_leave_no_output_and_can_run_again(spark):
    src = _folder_with({"one/w.txt": b"2000010115\nshort\n", "two/w.txt": b"bad\n"})
    out = os.path.join(tempfile.mkdtemp(prefix="linesmith-out-"), "y")
    os.makedirs(out + "-taken")
    with pytest.raises(FileExistsError):
        jobs.yearly_max_temperature(spark, src, out, quarantine_dir=out + "-taken")
    with pytest.raises(Exception, match="malformed"):
        jobs.yearly_max_temperature(spark, src, out, on_error="fail")
    assert not os.path.exists(out)
    assert jobs.yearly_max_temperature(spark, src, out).count() == 1
    rejects = spark.read.parquet(out + "-rejects").collect()
    assert sorted(r.file_path.rsplit("/", 2)[1] for r in rejects) == ["one", "two"]


def test_edge_and_mixed_jobs_fail_only_on_malformed_records(spark):
    edges = _folder_with({"e.txt": b"child parent\nana bo\nbo di\nchild\n"})
    out = os.path.join(tempfile.mkdtemp(prefix="linesmith-out-"), "g")
    got = jobs.grandparents(spark, edges, out, on_error="fail").collect()
    assert [tuple(r) for r in got] == [("ana", "di")]
    bad = _folder_with({"e.txt": b"child parent\nana bo\nnospace\n"})
    with pytest.raises(Exception, match="malformed edge"):
        jobs.grandparents(spark, bad, out + "-bad", on_error="fail")
    mixed = _folder_with({"f.txt": b"factoryname addressID\nNorth Mill 1\n",
                          "a.txt": b"addreddID addressname\n1 Oslo\n"})
    out2 = os.path.join(tempfile.mkdtemp(prefix="linesmith-out-"), "m")
    got = jobs.factory_addresses(spark, mixed, out2, on_error="fail").collect()
    assert [tuple(r) for r in got] == [("North Mill", "Oslo")]
