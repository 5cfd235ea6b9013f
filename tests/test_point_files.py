"""Ingest of uploaded files: own formats and columns, rejected files and rows; decoders and the writers' cuts."""

from __future__ import annotations

import bz2
import datetime as dt
import json
import time

import pandas as pd
import pyarrow as pa
import pytest
from pyarrow import parquet
from roadtrace.sources import files

UPLOADS = "upload_id long, file_format string, id_column string, time_column string, lat_column string, lon_column string"
NOON = 1772366400
AT_NOON = dt.datetime.fromtimestamp(NOON, dt.timezone.utc).replace(tzinfo=None)
# Made up for the test: ids that look like numbers.
ZEROS, EXPONENT = "000000000000", "4567890123e4"


def put(folder, upload, name, content):
    path = folder / f"upload_id={upload}"
    path.mkdir(parents=True)
    (path / name).write_bytes(content)


@pytest.mark.parametrize("frame_rows", [1, 3, 100])
def test_files_are_cut_by_their_rows_alone(monkeypatch, frame_rows):
    monkeypatch.setattr(files, "ROWS_PER_FILE", 4)
    rows = pd.DataFrame({"upload_id": [1] * 9 + [2] * 4 + [3] + [None] * 2, "n": range(16)})
    frames = (rows.iloc[i:i + frame_rows] for i in range(0, len(rows), frame_rows))
    assert [list(c["n"]) for c in files._chunks(frames, "upload_id")] == [
        [0, 1, 2, 3], [4, 5, 6, 7], [8], [9, 10, 11, 12], [13], [14, 15]]
