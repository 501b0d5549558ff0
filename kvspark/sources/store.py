"""Key-value stores kept as plain Parquet folders.

A store has one row per key.  Every key lives in one segment, and the files
are partitioned by ``part``, the segment modulo the number of folders.  So a
scan of some segments is a folder filter that Spark prunes at planning time
plus a pushed-down filter on ``segment``.

A write never changes files in use.  It joins the stored rows with the new
ones, writes the result to a fresh folder and then appends a row with that
folder's name to ``versions``.  The newest row names the store's folder, so a
write that dies before it leaves the store as it was.  Folders of earlier
versions stay until their owner removes them; :func:`earlier_folders` lists
them.  A store has one writer at a time.

Rows written together are collapsed to one per key first: by last write wins
when an order is given, and otherwise repeated keys must carry equal rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEGMENTS = 256
# Folders that the segments are spread over by default.
FOLDERS = 16
_KEY_TYPES = (T.StringType, T.LongType, T.IntegerType, T.ShortType, T.ByteType)
_RESERVED = ("segment", "part")
_VERSIONS = "version long, folder string, schema string, num_segments int, folders int"


class SchemaMismatch(ValueError):
    """Rows offered to a store do not match its schema."""


@dataclass(frozen=True)
class Version:
    """One state of a store: its folder, or None while it has no entries, and its layout."""

    version: int
    folder: str | None
    schema: T.StructType
    num_segments: int = SEGMENTS
    folders: int = FOLDERS

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def full_schema(self) -> T.StructType:
        return T.StructType([*self.schema.fields, *(T.StructField(c, T.IntegerType(), False) for c in _RESERVED)])


def segment_of(key: Column | str, num_segments: int = SEGMENTS) -> Column:
    """Segment of a key: CRC-32 of its UTF-8 string form, modulo the segment count."""
    key = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(num_segments)).cast("int")


def _versions(spark: SparkSession, path: str) -> DataFrame | None:
    """All versions of a store, read afresh since another process may have written it."""
    try:
        return spark.read.schema(_VERSIONS).json(f"{path.rstrip('/')}/versions")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def current_version(spark: SparkSession, path: str) -> Version | None:
    """The version in use, or None if ``path`` holds no store."""
    versions = _versions(spark, path)
    row = versions.orderBy(F.desc("version")).first() if versions is not None else None
    return None if row is None else Version(row[0], row[1], T.StructType.fromDDL(row[2]), row[3], row[4])


def committed_folders(spark: SparkSession, path: str) -> DataFrame:
    """``folder``: the name of every folder that is or was in use."""
    versions = _versions(spark, path)
    if versions is None:
        raise FileNotFoundError(f"no store at {path}")
    return versions.select("folder").where("folder is not null")


def earlier_folders(spark: SparkSession, path: str) -> list[str]:
    """Paths of folders that were replaced; nothing reads them but scans that started before."""
    now = _require_store(spark, path).folder
    return [f"{path.rstrip('/')}/{row.folder}" for row in committed_folders(spark, path).collect() if row.folder != now]


def _commit(spark: SparkSession, path: str, version: Version, folder: str | None) -> None:
    """Append the row that puts ``folder`` into use."""
    values = (version.version + 1, folder, version.schema.toDDL(), version.num_segments, version.folders)
    names = [field.split()[0] for field in _VERSIONS.split(", ")]
    row = spark.range(1, numPartitions=1).select(*(F.lit(v).alias(c) for c, v in zip(names, values, strict=True)))
    row.write.mode("append").json(f"{path.rstrip('/')}/versions")


def _require_store(spark: SparkSession, path: str) -> Version:
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no store at {path}")
    return version


def _new_version(schema: T.StructType, num_segments: int, folders: int) -> Version:
    """The version before a new store's first one; checks its layout."""
    names = schema.fieldNames()
    if "key" not in names or "value" not in names:
        raise SchemaMismatch(f"a store needs key and value columns, got {names}")
    if not isinstance(schema["key"].dataType, _KEY_TYPES):
        raise SchemaMismatch(f"store keys must be integral or strings, got {schema['key'].dataType.simpleString()}")
    for n in _RESERVED:
        if n in names:
            raise SchemaMismatch(f"{n} is kept by the store and cannot be a column")
    if not 1 <= num_segments <= 1 << 16:
        raise ValueError(f"segment count out of range: {num_segments}")
    if not 1 <= folders <= num_segments:
        raise ValueError(f"folder count out of range: {folders}")
    schema = T.StructType([T.StructField(f.name, f.dataType, f.name != "key") for f in schema.fields])
    return Version(0, None, schema, num_segments, folders)


def create_store(spark: SparkSession, path: str, schema: T.StructType | str, num_segments: int = SEGMENTS,
                 folders: int = FOLDERS) -> None:
    """Create an empty store; fails if ``path`` already holds one.

    ``schema`` holds ``key``, ``value`` and any further columns kept per key.
    ``folders`` sets how many physical folders the segments are spread over.
    """
    first = _new_version(T.StructType.fromDDL(schema) if isinstance(schema, str) else schema, num_segments, folders)
    if current_version(spark, path) is not None:
        raise FileExistsError(f"a store already exists at {path}")
    _commit(spark, path, first, None)


def store_schema(spark: SparkSession, path: str) -> T.StructType:
    """Key, value and further columns of the store at ``path``."""
    return _require_store(spark, path).schema


def check_segments(segments: Iterable[int], num_segments: int = SEGMENTS) -> list[int]:
    """The segment ids as a sorted list; raises for ids outside the store's range."""
    ids = sorted({int(s) for s in segments})
    bad = [s for s in ids if not 0 <= s < num_segments]
    if bad:
        raise ValueError(f"segment ids outside 0..{num_segments - 1}: {bad[:10]}")
    return ids


def _entries(spark: SparkSession, path: str, version: Version, folder: str | None = None) -> DataFrame:
    """The rows of the version's folder, or of another one, with ``segment`` and ``part``."""
    folder = folder or version.folder
    if folder is None:
        return spark.createDataFrame([], version.full_schema())
    return spark.read.schema(version.full_schema()).parquet(f"{path.rstrip('/')}/{folder}")


def scan(spark: SparkSession, path: str, segments: Iterable[int] | None = None) -> DataFrame:
    """Every entry of a store, or of the given segments only, as ``key, value, ..., segment``.

    ``path`` may also be a plain Parquet table with ``key``, ``value`` and
    ``segment`` columns; a segment filter is then a pushed-down row filter
    instead of a pruned folder list.
    """
    version = current_version(spark, path)
    rows = spark.read.parquet(path) if version is None else _entries(spark, path, version)
    if segments is not None:
        ids = check_segments(segments, SEGMENTS if version is None else version.num_segments)
        if version is not None:
            rows = rows.where(F.col("part").isin(sorted({s % version.folders for s in ids})))
        rows = rows.where(F.col("segment").isin(ids)) if ids else rows.limit(0)
    return rows if version is None else rows.drop("part")


def _cast_or_fail(name: str, have: T.DataType, want: T.DataType) -> bool:
    """Whether ``have`` must be cast to ``want``; raises if it can't be taken as it."""
    if have == want:
        return False
    integral = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    if isinstance(want, T.LongType) and isinstance(have, integral):
        return True
    if _same_shape(have, want):
        return True
    raise SchemaMismatch(f"column {name} is {have.simpleString()} but the store holds {want.simpleString()}")


def _same_shape(have: T.DataType, want: T.DataType) -> bool:
    """Equal types apart from nullability."""
    if isinstance(have, T.StructType) and isinstance(want, T.StructType):
        return len(have.fields) == len(want.fields) and all(
            a.name == b.name and _same_shape(a.dataType, b.dataType) for a, b in zip(have.fields, want.fields)
        )
    if isinstance(have, T.ArrayType) and isinstance(want, T.ArrayType):
        return _same_shape(have.elementType, want.elementType)
    if isinstance(have, T.MapType) and isinstance(want, T.MapType):
        return _same_shape(have.keyType, want.keyType) and _same_shape(have.valueType, want.valueType)
    return have == want


def conform(df: DataFrame, version: Version, keep: Sequence[str] = ()) -> DataFrame:
    """Check ``df`` against the store schema before any job runs.

    Raises :class:`SchemaMismatch` for a missing, unknown or differently typed
    column.  The returned plan fails at run time on a null key or null value,
    so a bad row aborts the write before anything is committed.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in version.columns if c not in have]
    if missing:
        raise SchemaMismatch(f"missing columns {missing}; the store holds {version.columns}")
    extra = [c for c in have if c not in version.columns and c not in keep and c != "segment"]
    if extra:
        raise SchemaMismatch(f"columns {extra} are not in the store, which holds {version.columns}")
    out = []
    for f in version.schema.fields:
        c = F.col(f.name)
        if _cast_or_fail(f.name, have[f.name], f.dataType):
            c = c.cast(f.dataType)
        if f.name in ("key", "value"):
            c = F.coalesce(c, F.raise_error(F.lit(f"null {f.name} offered to a store")))
        out.append(c.alias(f.name))
    out += [F.col(c) for c in keep if c not in version.columns]
    if "segment" in have:
        out.append(F.col("segment").cast("int"))
    return df.select(*out)


def unique_by_key(df: DataFrame) -> DataFrame:
    """One row per key; fails at run time for a key written with different rows.

    Exact repeats collapse.  Aggregated with partial aggregation, so a hot
    key reaches the shuffle as one row per map task.
    """
    rest = [c for c in df.columns if c != "key"]
    if not rest:
        return df.dropDuplicates(["key"])
    both = F.struct(*rest)
    agg = df.groupBy("key").agg(F.min(both).alias("_lo"), F.max(both).alias("_hi"))
    checked = F.when(
        F.col("_lo") != F.col("_hi"),
        F.raise_error(F.concat(F.lit("key written twice with different rows and no order: "), F.col("key").cast("string"))),
    ).otherwise(F.col("_lo"))
    return agg.select("key", checked.alias("_row")).select("key", "_row.*")


def last_write_wins(df: DataFrame, order_by: Sequence[Column | str], key: str = "key") -> DataFrame:
    """One row per key: the row greatest in ``order_by``, all columns kept.

    ``max_by`` over a struct aggregates partially before the shuffle, so a
    key holding a third of the rows costs one row per map task.  Callers make
    ``order_by`` unique within a key; a null order value is never greatest.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    parts = []
    for i, c in enumerate(order):
        parts += [c.isNotNull().alias(f"_p{i}"), c.alias(f"_o{i}")]
    rest = [c for c in df.columns if c != key]
    picked = df.groupBy(key).agg(F.max_by(F.struct(*rest), F.struct(*parts)).alias("_row"))
    return picked.select(key, "_row.*")


def _one_per_key(df: DataFrame, version: Version, order_by: Sequence[Column | str] | None, unique: bool) -> DataFrame:
    """Checked rows of the store's columns and ``segment``, collapsed to one per key unless ``unique``."""
    expressions = {f"_order{i}": c for i, c in enumerate(order_by or ()) if not isinstance(c, str)}
    df = df.withColumns(expressions) if expressions else df
    order_names = [c if isinstance(c, str) else f"_order{i}" for i, c in enumerate(order_by or ())]
    rows = conform(df, version, keep=order_names)
    if order_names:
        rows = last_write_wins(rows, order_names)
    elif not unique:
        rows = unique_by_key(rows)
    if "segment" not in rows.columns:
        rows = rows.withColumn("segment", segment_of("key", version.num_segments))
    return rows.select(*version.columns, "segment")


MergeFn = Callable[[Callable[[str], Column], Callable[[str], Column]], dict[str, Column]]


def upsert(
    df: DataFrame,
    path: str,
    order_by: Sequence[Column | str] | None = None,
    keep_newer: Sequence[str] | None = None,
    merge: MergeFn | None = None,
    unique: bool = False,
    before_commit: Callable[[str], None] | None = None,
) -> None:
    """Write ``df`` into the store at ``path``: insert new keys, replace the rows of stored ones, keep all others.

    * ``order_by``: rows of one key are collapsed to the greatest (last write
      wins); without it, a key offered twice with different rows fails.
    * ``keep_newer``: store columns giving the write order; a stored row is
      replaced only by a strictly greater one, so late or repeated writes
      change nothing.
    * ``merge``: a function of the old and new row's column getters giving
      the new columns, e.g. adding counts; the old getter yields nulls for a
      new key.
    * ``unique``: the rows have one per key by construction, e.g. the
      output of an aggregation by key, so no collapsing step is planned.
    * ``before_commit`` gets the name of the written folder just before it
      comes into use.  What it records under that name becomes valid with it,
      see :func:`committed_folders`.

    Columns of ``df`` must match the store schema; ``order_by`` columns may be
    added.  A ``segment`` column, if present, places new keys; existing keys
    stay where they are.  Nothing is written unless every row is valid.
    """
    spark = df.sparkSession
    version = _require_store(spark, path)
    new = _one_per_key(df, version, order_by, unique).withColumn("_new", F.lit(True))
    old = _entries(spark, path, version).drop("part").withColumn("_old", F.lit(True))
    is_new = F.col("n._new").isNotNull()

    def o(c: str) -> Column:
        return F.col(f"o.{c}")

    def n(c: str) -> Column:
        return F.col(f"n.{c}")

    merged = merge(o, n) if merge is not None else {}
    if keep_newer:
        # A missing order value is older than any present one.
        older = F.struct(*[x for c in keep_newer for x in (o(c).isNotNull(), o(c))])
        newer = F.struct(*[x for c in keep_newer for x in (n(c).isNotNull(), n(c))])
        is_new = is_new & (F.col("o._old").isNull() | (newer > older))
    values = [F.when(is_new, merged.get(c, n(c))).otherwise(o(c)).alias(c) for c in version.columns if c != "key"]
    rows = old.alias("o").join(new.alias("n"), "key", "full_outer")
    rows = rows.select("key", *values, F.coalesce(o("segment"), n("segment")).alias("segment"))
    folder = _write(rows, path, version)
    if before_commit is not None:
        before_commit(folder)
    _commit(spark, path, version, folder)


def rewrite(spark: SparkSession, path: str, change: Callable[[DataFrame], DataFrame]) -> None:
    """Replace a store's entries by ``change(entries)``, which must keep the columns and one row per key."""
    version = _require_store(spark, path)
    rows = change(_entries(spark, path, version).drop("part"))
    _commit(spark, path, version, _write(conform(rows, version), path, version))


def _write(rows: DataFrame, path: str, version: Version, rebalance: bool = True) -> str:
    """Write rows with their segments into a fresh folder and return its name.

    With ``rebalance``, rows are grouped into tasks by part, and adaptive
    execution splits large parts and merges small ones, so that files have an
    even size; without it, each task writes its rows as they are, which suits
    rows read from one part per task.  Rows are sorted by segment within each
    file, so that a segment filter skips row groups.
    """
    folder = f"data-{uuid.uuid4().hex[:12]}"
    rows = rows.withColumn("part", F.pmod("segment", F.lit(version.folders)).cast("int"))
    if rebalance:
        rows = rows.hint("rebalance", "part")
    rows.sortWithinPartitions("part", "segment").write.partitionBy("part").parquet(f"{path.rstrip('/')}/{folder}")
    return folder


def load(df: DataFrame, path: str, order_by: Sequence[Column | str] | None = None,
         num_segments: int = SEGMENTS, drop_nulls: bool = False, unique: bool = False,
         folders: int = FOLDERS) -> None:
    """Upsert ``df`` into the store at ``path``, creating it with ``df``'s schema if needed.

    With ``drop_nulls`` rows with a null key or value are left out instead
    of failing the load.  Loading into a new store without an order writes the
    rows first and then checks, on the keys alone, that each is there once,
    unless they are ``unique`` by construction.  The store exists only after
    that, so a load that fails leaves none.
    """
    spark = df.sparkSession
    if drop_nulls:
        df = df.where(F.col("key").isNotNull() & F.col("value").isNotNull())
    if current_version(spark, path) is not None:
        upsert(df, path, order_by=order_by, unique=unique)
        return
    skip = {*_RESERVED, *(c for c in (order_by or ()) if isinstance(c, str))}
    version = _new_version(T.StructType([f for f in df.schema.fields if f.name not in skip]), num_segments, folders)
    folder = _write(_one_per_key(df, version, order_by, unique=True), path, version)
    if not order_by and not unique:
        written = _entries(spark, path, version, folder).drop("part")
        if not written.groupBy("key").count().where("count > 1").isEmpty():
            places = written.groupBy("key").agg(F.min("segment").alias("segment"))
            folder = _write(unique_by_key(written.select(*version.columns)).join(places, "key"), path, version)
    _commit(spark, path, version, folder)


def clear(spark: SparkSession, path: str) -> None:
    """Remove every entry; the store keeps its schema and stays readable and writable."""
    _commit(spark, path, _require_store(spark, path), None)


def copy_store(spark: SparkSession, source: str, target: str, segments: Iterable[int] | None = None) -> None:
    """Copy every entry of ``source``, a store or a keyed table, into ``target``.

    With ``segments``, only the entries of those segments are copied.  Keys
    keep their segments.  The target is created with the source schema when
    missing; copying again changes nothing.  A store copied into a new store
    is a map-only job: its keys are unique already and each scan task reads
    one part, so rows are written as they are read.
    """
    rows = scan(spark, source, segments)
    version = current_version(spark, source)
    if version is None or current_version(spark, target) is not None:
        load(rows, target)
        return
    _commit(spark, target, replace(version, version=0), _write(rows, target, version, rebalance=False))
