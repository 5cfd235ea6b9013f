"""Ingest rules on made-up pings: every quarantine reason, zero coordinates and exact repeats."""

from __future__ import annotations

import datetime as dt

from roadtrace.operators import standardize as S

PINGS = ("trj_id string, upload_id long, pingtimestamp long, rawlat double, rawlng double, "
         "speed double")
UPLOADS = ("upload_id long, id_column string, time_column string, lat_column string, "
           "lon_column string")


def test_every_reason_and_the_kept_rows(spark):
    # Made-up pings: one upload with a good mapping, one naming a column in the wrong case.
    pings = spark.createDataFrame([
        ("a", 1, 1772400000, -34.5, -58.4, 1.0),
        ("a", 1, 1772400000, -34.5, -58.4, 1.0),      # exact repeat, kept twice
        ("a", 1, 0, 0.0, 0.0, 1.0),                   # epoch 0 and zero coordinates are accepted
        ("a", 1, None, -34.5, -58.4, 1.0),            # missing_time
        ("a", 1, 1772400001, float("nan"), -58.4, 1.0),  # missing_coordinate
        ("a", 1, 1772400002, -34.5, None, 1.0),       # missing_coordinate
        ("a", 1, 1772400003, 91.0, -58.4, 1.0),       # out_of_range
        ("a", 1, 1772400004, -34.5, -181.0, 1.0),     # out_of_range
        ("b", 2, 1772400005, -34.5, -58.4, 1.0),      # missing_columns (whole upload)
        ("c", 3, 1772400006, -34.5, -58.4, 1.0),      # unknown_upload
    ], PINGS)
    uploads = spark.createDataFrame([
        (1, "trj_id", "pingtimestamp", "rawlat", "rawlng"),
        (2, "trj_id", "pingtimestamp", "rawlat", "RawLng"),
    ], UPLOADS)
    st = S.standardize_uploads(pings, uploads)
    kept = sorted((r["traj_id"], r["timestamp"], r["latitude"], r["longitude"], r["upload_id"])
                  for r in st.points.collect())
    t = dt.datetime.fromtimestamp(1772400000, dt.UTC).replace(tzinfo=None)
    assert kept == [("a", dt.datetime(1970, 1, 1), 0.0, 0.0, 1), ("a", t, -34.5, -58.4, 1),
                    ("a", t, -34.5, -58.4, 1)]
    reasons = sorted(r["reason"] for r in st.rejected.collect())
    assert reasons == ["missing_columns", "missing_coordinate", "missing_coordinate", "missing_time",
                       "out_of_range", "out_of_range", "unknown_upload"]
    summary = {r["upload_id"]: (r["kept"], r["rejected"]) for r in st.summary.collect()}
    assert summary == {1: (3, 5), 2: (0, 1), 3: (0, 1)}
    check = {r["upload_id"]: (r["ok"], list(r["missing"]), r["rows"])
             for r in S.standardize_points(pings, uploads).collect()}
    assert check == {1: (True, [], 8), 2: (False, ["RawLng"], 0)}


def test_two_valid_mappings_choose_columns_per_upload(spark):
    pings = spark.createDataFrame([("a", 1, 1772400000, -34.5, -58.4, 7.0)], PINGS)
    uploads = spark.createDataFrame([(1, "trj_id", "pingtimestamp", "rawlat", "rawlng"),
                                     (9, "trj_id", "pingtimestamp", "rawlng", "rawlat")], UPLOADS)
    r = S.standardize_uploads(pings, uploads).points.first()
    assert (r["latitude"], r["longitude"]) == (-34.5, -58.4)
