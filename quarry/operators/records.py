"""Landing objects to records: the Arrow-batched parse and record accessors.

``parse_objects`` runs :func:`quarry.functions.jsonrecords.parse_body` over Arrow
batches of bodies (``mapInArrow``), keeping every other input column, and adds:

* ``body_ok``, ``reason``, ``detected`` -- body-level verdicts,
* ``records``  -- array of (position, n_fields, record, members),
* ``bad_lines`` -- array of (line_number, line) for lines layouts.

Each member is (key as written, field lower-cased, kind, text = string form, dtype).
Everything after the parse is plain Spark SQL on these columns.
"""

from __future__ import annotations

import gc

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import (
    ArrayType, BooleanType, IntegerType, LongType, StringType, StructField, StructType,
)

from quarry.functions.jsonrecords import SCALAR_TYPES, read_body, recover_body

MEMBER = StructType([
    StructField("key", StringType()),
    StructField("field", StringType()),
    StructField("kind", StringType()),
    StructField("text", StringType()),
    StructField("dtype", StringType()),
])
RECORD = StructType([
    StructField("position", LongType()),
    StructField("n_fields", IntegerType()),
    StructField("record", StringType()),
    StructField("members", ArrayType(MEMBER)),
])
BAD_LINE = StructType([
    StructField("line_number", LongType()),
    StructField("line", StringType()),
])
PARSE_FIELDS = [
    StructField("body_ok", BooleanType()),
    StructField("reason", StringType()),
    StructField("detected", StringType()),
    StructField("records", ArrayType(RECORD)),
    StructField("bad_lines", ArrayType(BAD_LINE)),
]

_A_MEMBER = pa.struct([(f.name, pa.string()) for f in MEMBER.fields])
_A_RECORD = pa.struct([
    ("position", pa.int64()), ("n_fields", pa.int32()), ("record", pa.string()),
    ("members", pa.list_(_A_MEMBER)),
])
_A_BAD = pa.struct([("line_number", pa.int64()), ("line", pa.string())])
_A_FIELDS = [
    ("body_ok", pa.bool_()), ("reason", pa.string()), ("detected", pa.string()),
    ("records", pa.list_(_A_RECORD)), ("bad_lines", pa.list_(_A_BAD)),
]

# Members most reports need; counts and checks still see every member.
ID_NAME = ("id", "name")

# Bodies can reach megabytes: batches from Spark are capped in rows, and each is
# parsed in slices, which bounds the Python worker's memory.
ROWS_PER_SLICE = 64
ARROW_BATCH_ROWS = 256


def _clean(value):
    """Replace lone surrogates (from escapes like \\ud800) that UTF-8 cannot hold."""
    if isinstance(value, str):
        return value.encode("utf-8", "surrogatepass").decode("utf-8", "replace")
    return value


def _strings(values: list) -> pa.Array:
    try:
        return pa.array(values, pa.string())
    except (pa.ArrowInvalid, UnicodeEncodeError):
        return pa.array([_clean(v) for v in values], pa.string())


def _columns(results) -> list[pa.Array]:
    """Arrow columns of parse results, built from flat lists and offsets."""
    ok, reason, detected = [], [], []
    rec_offsets, positions, n_fields, texts = [0], [], [], []
    mem_offsets, mcols = [0], ([], [], [], [], [])
    bad_offsets, bad_numbers, bad_lines = [0], [], []
    for body_ok, why, found, records, bad in results:
        ok.append(body_ok)
        reason.append(why)
        detected.append(found)
        for position, n, record, members in records:
            positions.append(position)
            n_fields.append(n)
            texts.append(record)
            for m in members:
                for col, v in zip(mcols, m):
                    col.append(v)
            mem_offsets.append(len(mcols[0]))
        rec_offsets.append(len(positions))
        for number, line in bad:
            bad_numbers.append(number)
            bad_lines.append(line)
        bad_offsets.append(len(bad_numbers))
    member = pa.StructArray.from_arrays([_strings(c) for c in mcols], fields=list(_A_MEMBER))
    members = pa.ListArray.from_arrays(pa.array(mem_offsets, pa.int32()), member)
    record = pa.StructArray.from_arrays(
        [pa.array(positions, pa.int64()), pa.array(n_fields, pa.int32()), _strings(texts), members],
        fields=list(_A_RECORD))
    bad_struct = pa.StructArray.from_arrays(
        [pa.array(bad_numbers, pa.int64()), _strings(bad_lines)], fields=list(_A_BAD))
    return [
        pa.array(ok, pa.bool_()), _strings(reason), _strings(detected),
        pa.ListArray.from_arrays(pa.array(rec_offsets, pa.int32()), record),
        pa.ListArray.from_arrays(pa.array(bad_offsets, pa.int32()), bad_struct),
    ]


def _parser(keep: list[str], with_types: bool, with_record: bool, fields, read):
    wanted = frozenset(fields) if fields is not None else None

    def run(batches):
        for big in batches:
            for offset in range(0, big.num_rows, ROWS_PER_SLICE):
                batch = big.slice(offset, ROWS_PER_SLICE)
                bodies = batch.column("body").to_pylist()
                layouts = batch.column("multiline").to_pylist()
                # Parsed values hold no cycles; looking for some takes as long as the parse.
                collecting = gc.isenabled()
                gc.disable()
                try:
                    columns = _columns([read(b, bool(m), with_types, with_record, wanted)
                                        for b, m in zip(bodies, layouts)])
                finally:
                    if collecting:
                        gc.enable()
                kept = [batch.column(name) for name in keep]
                yield pa.RecordBatch.from_arrays(kept + columns, names=keep + [n for n, _ in _A_FIELDS])
    return run


def bound_arrow_batches(spark, limit: int = ARROW_BATCH_ROWS) -> None:
    """Cap the rows of Arrow batches sent to Python workers at ``limit``.

    The default of 10,000 rows per batch would put gigabytes into one worker when
    bodies reach a megabyte.  The setting is a session one; a smaller value already
    set is kept.  (A byte cap, ``maxBytesPerBatch``, measured markedly slower.)
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    current = spark.conf.get(key, None)
    try:
        too_big = current is None or int(current) <= 0 or int(current) > limit
    except ValueError:
        too_big = True
    if too_big:
        spark.conf.set(key, str(limit))


def parse_objects(df: DataFrame, *, with_types: bool = False, with_record: bool = False,
                  fields: tuple[str, ...] | None = None, recover: bool = False) -> DataFrame:
    """Parse ``body`` under ``multiline``; every other column passes through.

    ``fields`` (lower-cased names) limits the members kept per record; counts,
    validity and duplicate checks always see every member.  ``recover`` gives malformed
    bodies the records that can still be read.
    """
    bound_arrow_batches(df.sparkSession)
    keep_fields = [f for f in df.schema.fields if f.name != "body"]
    schema = StructType(keep_fields + PARSE_FIELDS)
    keep = [f.name for f in keep_fields]
    return df.mapInArrow(_parser(keep, with_types, with_record, fields, recover_body if recover else read_body), schema)


def explode_records(parsed: DataFrame) -> DataFrame:
    """One row per well-formed record, with position, n_fields, record and members."""
    meta = [c for c in parsed.columns if c not in ("records", "bad_lines")]
    return parsed.select(*meta, F.explode("records").alias("r")).select(
        *meta, "r.position", "r.n_fields", "r.record", "r.members")


def member(field: str, members: str = "members") -> Column:
    """The member whose lower-cased name is ``field`` (null when absent)."""
    return F.get(F.filter(members, lambda m: m.field == field), 0)


def text(field: str) -> Column:
    """String form of a field: decoded string, exact number text, compact JSON, or null."""
    return member(field).getField("text")


def member_type(m: Column) -> Column:
    """Encoded type tree of a member: built in the parse for objects and arrays,
    looked up from the kind for scalars."""
    scalar = F.create_map(*[x for k, v in SCALAR_TYPES.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(m.getField("dtype"), scalar[m.getField("kind")])


def kind(field: str) -> Column:
    """JSON kind of a field; null when absent."""
    return member(field).getField("kind")
