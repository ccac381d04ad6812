"""Matrix ingest: hand totals, site fields of any type, misaligned records, existing
years, and results that do not depend on how the matrix is cut into blocks."""

from __future__ import annotations

import json
import os

import numpy as np
import pytest

from heliomap.plans.jobs import ingest_matrix_job
from heliomap.sources.matrix import scan_matrix


def _write(spark, folder, ghi, n_records=None, scale=10.0, block=2):
    # A made-up matrix for the test.
    os.makedirs(f"{folder}/ghi")
    for first in range(0, ghi.shape[1], block):
        np.save(f"{folder}/ghi/{first}.npy", ghi[:, first:first + block])
    rows = [(i, 30.0 + i, None if i == 1 else f"s{i}") for i in range(ghi.shape[1] if n_records is None else n_records)]
    spark.createDataFrame(rows, "position long, latitude double, state string").write.parquet(f"{folder}/sites")
    with open(f"{folder}/attributes.json", "w") as out:
        json.dump({"n_sites": ghi.shape[1], "scale_factor": scale}, out)


SMALL = np.array([[10, 0, 30000], [20, 0, 30000]], dtype=np.int16)


def test_job_writes_years_once(spark, tmp_path):
    _write(spark, f"{tmp_path}/in/2012", SMALL)
    _write(spark, f"{tmp_path}/in/2013", SMALL[:, :2], scale=5.0)
    run = lambda **more: ingest_matrix_job(spark, f"{tmp_path}/in", f"{tmp_path}/out", [2013, 2012], ("latitude", "state"), **more)
    expected = [(30.0, "s0", 3.0, 2012), (30.0, "s0", 6.0, 2013), (31.0, None, 0.0, 2012), (31.0, None, 0.0, 2013), (32.0, "s2", 6000.0, 2012)]
    assert sorted(map(tuple, run().collect()), key=lambda r: (r[0], r[3])) == expected
    with pytest.raises(FileExistsError):
        run()
    assert run(mode="replace").count() == 5


def test_misaligned_site_records_stop_before_writing(spark, tmp_path):
    _write(spark, f"{tmp_path}/in/2012", SMALL, n_records=2)
    with pytest.raises(ValueError, match="2 site records for a matrix of 3"):
        ingest_matrix_job(spark, f"{tmp_path}/in", f"{tmp_path}/out", [2012])
    assert not os.path.exists(f"{tmp_path}/out")


def test_missing_block_fails(spark, tmp_path):
    _write(spark, f"{tmp_path}/in", SMALL)
    os.remove(f"{tmp_path}/in/ghi/2.npy")
    with pytest.raises(Exception, match="no block for site 2"):
        scan_matrix(spark, f"{tmp_path}/in", 2012, ["latitude"]).collect()


@pytest.mark.parametrize("block", [1000, 97, 5000])
def test_block_size_does_not_matter(spark, tmp_path, block):
    ghi = np.random.default_rng(3).integers(0, 32767, size=(366, 1001), dtype=np.int16)
    _write(spark, f"{tmp_path}/in", ghi, scale=4.0, block=block)
    got = {r.position: r.ghi for r in scan_matrix(spark, f"{tmp_path}/in", 2010, ["position"]).collect()}
    assert got == dict(enumerate(ghi.sum(axis=0, dtype=np.int64) / 4.0))
