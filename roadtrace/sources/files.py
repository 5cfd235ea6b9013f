"""Point files in the formats uploaders send, read and written with a declared schema.

CSV (plain, gzip or bzip2 by extension), JSON Lines and Parquet use Spark's
own readers and writers. Formats Spark has no reader for are ingested as
directories of files: each file is loaded with ``binaryFile`` and decoded on
the executors (``mapInArrow``), so no file passes through the driver and
each task holds at most one file. Writers for those formats run on the
executors too, one file per upload and chunk of a partition.

Schemas are Spark DDL strings, e.g. :data:`POINT_SCHEMA`.
"""

from __future__ import annotations

import io
import json
import uuid
import zipfile
from collections.abc import Callable, Iterator
from xml.sax.saxutils import escape

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .decoders import OPENERS

POINT_SCHEMA = "traj_id STRING, timestamp TIMESTAMP, latitude DOUBLE, longitude DOUBLE, upload_id BIGINT"
# Timestamps as text keep microseconds and the UTC offset.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Rows per file written by the executor-side writers.
ROWS_PER_FILE = 200_000
# Bytes of files that Spark hands to a worker at a time (one file at least), unless the session sets another limit.
BATCH_BYTES = 32 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


# Workbooks count days from 1899-12-30, which is so many days before 1970-01-01.
WORKBOOK_EPOCH_DAYS = 25_569


def _time(text: Column, millis: Callable[[Column], Column]) -> Column:
    """A timestamp from text in ``TIMESTAMP_FORMAT``, or from a number that ``millis`` turns into
    milliseconds since 1970 (UTC); NULL for anything else."""
    number = text.try_cast("double")
    return F.coalesce(F.timestamp_millis(F.round(millis(number)).try_cast("long")),
                      F.try_to_timestamp(text, F.lit(TIMESTAMP_FORMAT)))


def _schema(schema: str | T.StructType) -> T.StructType:
    return schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)


# ---------------------------------------------------------------------------
# Spark-native formats
# ---------------------------------------------------------------------------

def read_csv(spark: SparkSession, path: str, schema: str | T.StructType = POINT_SCHEMA) -> DataFrame:
    """CSV files with a header; ``.gz`` and ``.bz2`` files are decompressed by extension."""
    return (spark.read.schema(_schema(schema)).option("header", True)
            .option("timestampFormat", TIMESTAMP_FORMAT).option("mode", "PERMISSIVE").csv(path))


def write_csv(df: DataFrame, path: str, compression: str | None = None,
              partition_by: str | None = "upload_id") -> None:
    """CSV with a header, one folder per ``partition_by`` value; ``compression`` gzip or bzip2."""
    w = (df.write.option("header", True).option("timestampFormat", TIMESTAMP_FORMAT)
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .option("compression", compression or "none"))
    if partition_by:
        w = w.partitionBy(partition_by)
    w.csv(path)


def read_json_lines(spark: SparkSession, path: str,
                    schema: str | T.StructType = POINT_SCHEMA) -> DataFrame:
    """JSON Lines (one record per line)."""
    return (spark.read.schema(_schema(schema)).option("timestampFormat", TIMESTAMP_FORMAT)
            .json(path))


def read_json_records(spark: SparkSession, path: str,
                      schema: str | T.StructType = POINT_SCHEMA) -> DataFrame:
    """JSON documents that are arrays of records; each element becomes a row."""
    return (spark.read.schema(_schema(schema)).option("multiLine", True)
            .option("timestampFormat", TIMESTAMP_FORMAT).json(path))


def read_json_columns(spark: SparkSession, path: str,
                      schema: str | T.StructType = POINT_SCHEMA) -> DataFrame:
    """JSON documents keyed by column, then by row label: ``{"col": {"0": v, ...}, ...}``.

    Each document is transposed by the task that loaded it, in time
    proportional to its size. Times are text or milliseconds since 1970.
    """
    return _typed(_decoded(spark, path, ".json", "json", schema), schema, lambda millis: millis)


# ---------------------------------------------------------------------------
# Executor-side writers for formats Spark cannot write
# ---------------------------------------------------------------------------

def _open_output(uri: str):
    from pyarrow import fs
    filesystem, p = fs.FileSystem.from_uri(uri)
    return filesystem.open_output_stream(p)


def _make_dirs(uri: str) -> None:
    from pyarrow import fs
    filesystem, p = fs.FileSystem.from_uri(uri)
    filesystem.create_dir(p, recursive=True)


def _chunks(batches: Iterator[pd.DataFrame], key: str | None) -> Iterator[pd.DataFrame]:
    """Rows of one key at a time, at most ``ROWS_PER_FILE``, from frames sorted by it.

    The cuts depend on the rows alone, not on how they are dealt to frames.
    """
    held: list[pd.DataFrame] = []
    for pdf in batches:
        for _, part in pdf.groupby(key, dropna=False, sort=False) if key else [(None, pdf)]:
            if held and key and not held[0][key].iloc[:1].reset_index(drop=True).equals(part[key].iloc[:1].reset_index(drop=True)):
                yield pd.concat(held)
                held = []
            while sum(map(len, held)) + len(part) >= ROWS_PER_FILE:
                room = ROWS_PER_FILE - sum(map(len, held))
                yield pd.concat([*held, part.iloc[:room]])
                held, part = [], part.iloc[room:]
            if len(part):
                held.append(part)
    if held:
        yield pd.concat(held)


def _records_json(pdf: pd.DataFrame) -> bytes:
    out = pdf.copy()
    recs = out.astype(object).where(out.notna(), None).to_dict(orient="records")
    return json.dumps(recs).encode()


def _columns_json(pdf: pd.DataFrame) -> bytes:
    out = pdf.copy()
    doc = {c: {str(i): (None if pd.isna(v) else (repr(float(v)) if isinstance(v, float) else str(v)))
               for i, v in enumerate(out[c].tolist())} for c in out.columns}
    return json.dumps(doc).encode()


def _feather(pdf: pd.DataFrame, schema: pa.Schema, session_tz: str) -> bytes:
    import pyarrow.feather as feather
    pdf = pdf.copy()
    for c in pdf.columns:
        # Workers see timestamps as naive wall-clock times of the session time zone.
        if pd.api.types.is_datetime64_any_dtype(pdf[c]) and pdf[c].dt.tz is None:
            pdf[c] = pdf[c].dt.tz_localize(session_tz).dt.tz_convert("UTC")
    table = pa.Table.from_pandas(pdf, schema=schema, preserve_index=False)
    buf = io.BytesIO()
    feather.write_feather(table, buf)
    return buf.getvalue()


def _col_letter(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def _xlsx(pdf: pd.DataFrame) -> bytes:
    """A one-sheet workbook: a header row, then text as inline strings and numbers as values."""
    out = pdf.copy()
    rows = []
    cols = list(out.columns)
    header = "".join(f'<c r="{_col_letter(j)}1" t="inlineStr"><is><t>{escape(str(c))}</t></is></c>'
                     for j, c in enumerate(cols))
    rows.append(f'<row r="1">{header}</row>')
    for i, rec in enumerate(out.itertuples(index=False), start=2):
        cells = []
        for j, v in enumerate(rec):
            ref = f"{_col_letter(j)}{i}"
            if v is None or (isinstance(v, float) and pd.isna(v)):
                continue
            if isinstance(v, (int, float)) and not isinstance(v, bool):
                cells.append(f'<c r="{ref}"><v>{repr(float(v)) if isinstance(v, float) else v}</v></c>')
            else:
                cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{escape(str(v))}</t></is></c>')
        rows.append(f'<row r="{i}">{"".join(cells)}</row>')
    sheet = ('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
             '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
             f'<sheetData>{"".join(rows)}</sheetData></worksheet>')
    parts = {
        "[Content_Types].xml": (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
            '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            '<Default Extension="xml" ContentType="application/xml"/>'
            '<Override PartName="/xl/workbook.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
            '<Override PartName="/xl/worksheets/sheet1.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
            '</Types>'),
        "_rels/.rels": (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" Target="xl/workbook.xml"/>'
            '</Relationships>'),
        "xl/workbook.xml": (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
            'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
            '<sheets><sheet name="points" sheetId="1" r:id="rId1"/></sheets></workbook>'),
        "xl/_rels/workbook.xml.rels": (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" Target="worksheets/sheet1.xml"/>'
            '</Relationships>'),
        "xl/worksheets/sheet1.xml": sheet,
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, text in parts.items():
            z.writestr(name, text)
    return buf.getvalue()


WRITERS = {
    "json_records": (_records_json, ".json"),
    "json_columns": (_columns_json, ".json"),
    "feather": (None, ".feather"),
    "xlsx": (_xlsx, ".xlsx"),
}


def write_files(df: DataFrame, path: str, fmt: str, split_by: str | None = "upload_id") -> DataFrame:
    """Write ``df`` as files of format ``fmt`` under ``path`` from the executors.

    Rows are partitioned by ``split_by``: each upload has one file, or one for
    every :data:`ROWS_PER_FILE` rows. Returns one row per file written:
    ``file``, ``rows``; the write runs when that result is evaluated.
    """
    encode, ext = WRITERS[fmt]
    if fmt != "feather":
        # Timestamps leave the JVM as text with their offset, so no time zone is assumed later.
        df = df.select(*[F.date_format(c.name, TIMESTAMP_FORMAT).alias(c.name)
                         if isinstance(c.dataType, T.TimestampType) else F.col(c.name)
                         for c in df.schema.fields])
    from pyspark.sql.pandas.types import to_arrow_schema
    arrow_schema = to_arrow_schema(df.schema)
    session_tz = df.sparkSession.conf.get("spark.sql.session.timeZone")
    _make_dirs(path)
    base, run = path.rstrip("/"), uuid.uuid4().hex[:12]

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        done = []
        # Named by partition and cut by rows alone: a task that runs again replaces all its files.
        task = TaskContext.get().partitionId()
        for i, part in enumerate(_chunks(batches, split_by)):
            name = f"{base}/part-{task:05d}-{run}-{i:05d}{ext}"
            data = _feather(part, arrow_schema, session_tz) if fmt == "feather" else encode(part)
            with _open_output(name) as out:
                out.write(data)
            done.append((name, len(part)))
        yield pd.DataFrame(done, columns=["file", "rows"])

    src = df.repartition(split_by).sortWithinPartitions(split_by) if split_by else df
    return src.mapInPandas(write, "file STRING, rows BIGINT")


# ---------------------------------------------------------------------------
# Executor-side readers
# ---------------------------------------------------------------------------

def binary_files(spark: SparkSession, path: str, ext: str = "") -> DataFrame:
    """``path, content`` of the files below a folder whose names end in ``ext``."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", f"*{ext}")
            .option("recursiveFileLookup", True).load(path).select("path", "content"))


def decode_files(files: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                 schema: str | T.StructType) -> DataFrame:
    """``files.mapInArrow`` with a few files in memory at a time, however many a task reads."""
    conf = files.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))
    return files.mapInArrow(run, schema)


def _decoded(spark: SparkSession, path: str, ext: str, fmt: str, schema: str | T.StructType) -> DataFrame:
    """The columns of ``schema`` as text from every file of format ``fmt``; NULL where a file lacks one."""
    names = [f.name for f in _schema(schema).fields]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                opened = OPENERS[fmt](content.as_py())
                for table in opened.read([n for n in names if n in opened.names]):
                    for part in table.to_batches():
                        yield pa.record_batch([part.column(n) if n in part.schema.names else pa.nulls(len(part), pa.string())
                                               for n in names], names)

    return decode_files(binary_files(spark, path, ext), decode, ", ".join(f"`{n}` STRING" for n in names))


def _typed(texts: DataFrame, schema: str | T.StructType, millis: Callable[[Column], Column]) -> DataFrame:
    return texts.select(*(
        (_time(F.col(f.name), millis) if isinstance(f.dataType, T.TimestampType) else F.col(f.name).cast(f.dataType))
        .alias(f.name) for f in _schema(schema).fields))


def read_feather(spark: SparkSession, path: str,
                 schema: str | T.StructType = POINT_SCHEMA) -> DataFrame:
    """A directory of Feather files, each decoded by the task that loaded it."""
    st = _schema(schema)
    names = [f.name for f in st.fields]
    from pyspark.sql.pandas.types import to_arrow_schema
    target = to_arrow_schema(st)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.feather as feather
        for batch in batches:
            for blob in batch.column("content").to_pylist():
                table = feather.read_table(io.BytesIO(blob)).select(names).cast(target)
                yield from table.to_batches()

    return decode_files(binary_files(spark, path, ".feather"), decode, st)


def read_xlsx(spark: SparkSession, path: str,
              schema: str | T.StructType = POINT_SCHEMA) -> DataFrame:
    """A directory of workbooks; the first sheet of each, with a header row naming the columns.

    Rows are handed out while a sheet is parsed, so memory doesn't grow with
    it. Times are text or date cells, which hold days.
    """
    return _typed(_decoded(spark, path, ".xlsx", "xlsx", schema), schema,
                  lambda days: (days - WORKBOOK_EPOCH_DAYS) * 86_400_000)


# ---------------------------------------------------------------------------
# OSM XML
# ---------------------------------------------------------------------------

def write_osm_xml(nodes: DataFrame, ways: DataFrame, path: str) -> None:
    """Nodes and ways as OSM XML documents (root ``osm``) under ``path``.

    Attributes ``id``, ``lat``, ``lon``, ``version``; tags as ``<tag k v/>``
    and way node references as ``<nd ref/>``, in order.
    """
    def tags(c: str):
        return F.transform(F.coalesce(F.col(c), F.array().cast("array<struct<key:string,value:string>>")),
                           lambda t: F.struct(t["key"].alias("_k"), t["value"].alias("_v")))
    n = nodes.select(F.col("node_id").alias("_id"), F.col("lat").alias("_lat"),
                     F.col("lon").alias("_lon"), F.col("version").alias("_version"),
                     tags("tags").alias("tag"))
    w = ways.select(F.col("way_id").alias("_id"), F.col("version").alias("_version"),
                    F.transform("node_refs", lambda r: F.struct(r.alias("_ref"))).alias("nd"),
                    tags("tags").alias("tag"))
    n.write.format("xml").option("rootTag", "osm").option("rowTag", "node").save(f"{path}/nodes")
    w.write.format("xml").option("rootTag", "osm").option("rowTag", "way").save(f"{path}/ways")


def read_osm_xml(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Scan OSM XML documents under ``path`` into ``(nodes, ways)`` with tags as key/value arrays."""
    tag_t = "ARRAY<STRUCT<_k: STRING, _v: STRING>>"
    nodes = (spark.read.format("xml").option("rowTag", "node").option("recursiveFileLookup", True)
             .option("ignoreSurroundingSpaces", False)
             .schema(f"_id BIGINT, _lat DOUBLE, _lon DOUBLE, _version INT, tag {tag_t}").load(path))
    ways = (spark.read.format("xml").option("rowTag", "way").option("recursiveFileLookup", True)
            .option("ignoreSurroundingSpaces", False)
            .schema(f"_id BIGINT, _version INT, nd ARRAY<STRUCT<_ref: BIGINT>>, tag {tag_t}")
            .load(path))

    def tags(c: str):
        return F.transform(F.coalesce(F.col(c), F.array().cast(tag_t)),
                           lambda t: F.struct(t["_k"].alias("key"), t["_v"].alias("value")))
    nodes = nodes.filter(F.col("_id").isNotNull()).select(
        F.col("_id").alias("node_id"), F.col("_lat").alias("lat"), F.col("_lon").alias("lon"),
        tags("tag").alias("tags"), F.col("_version").alias("version"))
    ways = ways.filter(F.col("_id").isNotNull()).select(
        F.col("_id").alias("way_id"),
        F.transform(F.coalesce("nd", F.array().cast("array<struct<_ref:bigint>>")),
                    lambda r: r["_ref"]).alias("node_refs"),
        tags("tag").alias("tags"), F.col("_version").alias("version"))
    return nodes, ways


# ---------------------------------------------------------------------------
# Databases
# ---------------------------------------------------------------------------

def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict,
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, partitions: int = 1) -> DataFrame:
    """A database table (for example the roads table) read in ``partitions`` parallel ranges.

    The caller supplies the connection URL and properties (user, password,
    driver); nothing is assumed about the database.
    """
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                           upperBound=upper, numPartitions=partitions, properties=properties)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict,
               batch_size: int = 10_000, mode: str = "append") -> None:
    """Write ``df`` to a database table in batched inserts (for example a staging table of
    updated road flags that the database then merges)."""
    df.write.option("batchsize", batch_size).jdbc(url, table, mode=mode, properties=properties)
