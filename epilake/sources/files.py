"""CSV and JSON-lines feeds, file listings and files fetched by URL.

Every reader runs on the executors: the files are split and parsed in
parallel, and nothing but file metadata passes through the Spark driver.
Declare a schema wherever it is known; inference costs a full extra pass over
the data.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from epilake.sources import hadoop
from epilake.sources.remote import RANGE_BYTES, fetch_lines

PathArg = str | Sequence[str]

_BOM = "\ufeff"

# A quote inside a quoted field is written twice.
_CSV = {"header": True, "encoding": "UTF-8", "escape": '"'}


def _paths(paths: PathArg) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def _strip_header_names(df: DataFrame) -> DataFrame:
    """Drop a byte-order mark and stray quotes from header-derived names."""
    renames = {}
    for name in df.columns:
        clean = name.lstrip(_BOM).strip('"')
        if clean != name:
            renames[name] = clean
    return df.withColumnsRenamed(renames) if renames else df


def scan_csv_header(spark: SparkSession, paths: PathArg, multiline: bool = False) -> DataFrame:
    """Headered CSV: names from the header, every value as text.

    Empty fields read as NULL; quoted fields are unquoted; a UTF-8
    byte-order mark before the header is removed from the first name.
    ``multiline`` allows line breaks inside quoted fields, at the price of
    reading each file in one task.
    """
    df = spark.read.csv(_paths(paths), inferSchema=False, multiLine=multiline, **_CSV)
    return _strip_header_names(df)


def scan_csv_schema(
    spark: SparkSession,
    paths: PathArg,
    schema: StructType | str,
    date_format: str = "yyyy-MM-dd",
    multiline: bool = False,
) -> DataFrame:
    """Headered CSV bound to a declared schema by position.

    Header names are ignored.  A cell that does not parse as its column's
    type, including a date that is not a real ``date_format`` date, becomes
    NULL and the row stays.
    """
    return spark.read.csv(
        _paths(paths),
        schema=schema,
        **_CSV,
        enforceSchema=True,
        mode="PERMISSIVE",
        dateFormat=date_format,
        multiLine=multiline,
    )


def scan_csv_infer(spark: SparkSession, paths: PathArg, multiline: bool = False) -> DataFrame:
    """Headered CSV with column types inferred from all values.

    Whole numbers become int when they fit in 32 bits, else bigint; numbers
    with a fraction become double; anything else string.  Inference reads
    the data once more than a declared schema does.
    """
    return _read_inferred(spark.read.option("multiLine", multiline), _paths(paths))


def _read_inferred(reader: DataFrameReader, paths: PathArg) -> DataFrame:
    """Read CSV with inferred number types; dates, flags and the rest stay text."""
    inferred = reader.csv(paths, inferSchema=True, **_CSV).schema
    numbers = (IntegerType, LongType, DoubleType)
    fields = [StructField(f.name, f.dataType if isinstance(f.dataType, numbers) else StringType()) for f in inferred.fields]
    return _strip_header_names(reader.csv(paths, schema=StructType(fields), **_CSV))


def scan_json_schema(spark: SparkSession, paths: PathArg, schema: StructType | str, date_format: str = "yyyy-MM-dd") -> DataFrame:
    """JSON lines bound to a declared schema by field name.

    Key order does not matter, a missing key gives NULL and unknown keys are
    ignored.
    """
    return spark.read.json(_paths(paths), schema=schema, mode="PERMISSIVE", dateFormat=date_format)


def scan_json_infer(spark: SparkSession, paths: PathArg) -> DataFrame:
    """JSON lines with an inferred schema: one column per key, ordered by name.

    Never bind the result to another table by position.
    """
    return spark.read.json(_paths(paths), mode="PERMISSIVE")


LISTING_SCHEMA = StructType(
    [
        StructField("path", StringType(), True),
        StructField("length", LongType(), True),
        StructField("modified", TimestampType(), True),
    ]
)


def list_files(spark: SparkSession, prefixes: PathArg, suffix: str) -> DataFrame:
    """Files whose full path starts with a prefix and ends with ``suffix``.

    Searched recursively; the suffix match is case-sensitive.  Returns
    ``path`` (full URI), ``length`` in bytes and ``modified``.  No match
    gives no rows.  The listing is Spark's own parallel file listing; file
    contents are never read.  Empty files and names starting with ``_`` or
    ``.`` are not listed.
    """
    parts = []
    for prefix in _paths(prefixes):
        qualified = hadoop.qualify(spark, prefix)
        try:
            found = (
                spark.read.format("binaryFile")
                .option("recursiveFileLookup", "true")
                .option("pathGlobFilter", "*" + _glob_escape(suffix))
                .load(_glob_escape(qualified) + "*")
                .select(
                    F.col("path"),
                    F.col("length").cast("bigint").alias("length"),
                    F.col("modificationTime").cast("timestamp").alias("modified"),
                )
            )
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                continue
            raise
        parts.append(found.where(F.col("path").startswith(qualified) & F.col("path").endswith(suffix)))
    if not parts:
        return spark.createDataFrame([], LISTING_SCHEMA)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.dropDuplicates(["path"]) if len(parts) > 1 else out


def _glob_escape(text: str) -> str:
    return "".join("\\" + ch if ch in "*?[]{}\\" else ch for ch in text)


SCAN_FORMATS = ("csv", "json")


def scan_matching(
    spark: SparkSession,
    prefix: str,
    suffix: str,
    fmt: str,
    first_only: bool = False,
) -> DataFrame:
    """Read every file under ``prefix`` ending in ``suffix`` as one table.

    ``fmt`` is ``'csv'`` (header, inferred types) or ``'json'`` (JSON lines,
    inferred types).  With ``first_only`` only the matching file whose path
    sorts first is read.  No matching file and any other format are errors.
    """
    if fmt not in SCAN_FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; use one of {SCAN_FORMATS}")
    listing = list_files(spark, prefix, suffix)
    if first_only:
        first = listing.agg(F.min("path")).first()[0]
        if first is None:
            raise FileNotFoundError(f"no file under {prefix!r} ends with {suffix!r}")
        paths: list[str] | str = [first]
    else:
        if listing.limit(1).count() == 0:
            raise FileNotFoundError(f"no file under {prefix!r} ends with {suffix!r}")
        paths = _glob_escape(hadoop.qualify(spark, prefix)) + "*"
    reader = (
        spark.read.option("pathGlobFilter", "*" + _glob_escape(suffix))
        .option("recursiveFileLookup", "true")
    )
    if fmt == "csv":
        return _read_inferred(reader, paths)
    return reader.json(paths)


def scan_url_csv(spark: SparkSession, url: str, landing_dir: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Fetch a CSV file by URL onto shared storage, then read it with inference.

    The executors fetch byte ranges of the file side by side and write them
    below ``landing_dir``, a folder that they all can read; a server without
    ranges is read by one task.  Only the header passes through the Spark
    driver.  Quoted fields must not hold line breaks.  An unreachable URL is
    an error.
    """
    target = f"{landing_dir.rstrip('/')}/{uuid.uuid4().hex[:12]}"
    fetch_lines(spark, url, range_bytes).write.text(target)
    return scan_csv_infer(spark, target)


__all__ = [
    "LISTING_SCHEMA",
    "SCAN_FORMATS",
    "list_files",
    "scan_csv_header",
    "scan_csv_infer",
    "scan_csv_schema",
    "scan_json_infer",
    "scan_json_schema",
    "scan_matching",
    "scan_url_csv",
]
