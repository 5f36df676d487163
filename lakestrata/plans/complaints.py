"""Complaint records: three source shapes harmonized into one table, plus record-level jobs.

Sources
  coded      ``complaints``: one wide row of codes and free text per record (source_id 1)
  notes      ``complaint_notes``: several typed note streams per record (merged per record)
  legacy     ``complaint_attrs``: attribute-value rows with versions and child grids (source_id 3)

All coded columns decode through the one shared code table ``complaint_codes``; free
text is masked with ``functions.text.redact`` before it is stored.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ..functions.text import hash_key, labelled_concat, normalize_flag, redact
from ..functions.timeparse import seconds_between
from ..operators.columns import conform_schema
from ..operators.decode import decode_codes
from ..operators.dedupe import latest_per_key
from ..operators.eav import PivotColumn, eav_pivot, latest_cells
from ..operators.layout import BucketedTable
from ..operators.merge import merge_frames, merge_preserve, merge_upsert
from ..sources.raw import read_raw
from ..sources.tables import VersionedTable, remove_own_folder, stage
from .control import RunLog, audited_load, incremental_extract, watermark_from_log

CODED_SOURCE_ID = 1
LEGACY_SOURCE_ID = 3

# Output label -> coded column of the complaints table.
COMPLAINT_CODE_COLUMNS = {
    "status": "status_id",
    "product": "product_code",
    "failure": "failure_code",
    "region": "region_code",
    "hazard": "hazard_code",
    "outcome": "outcome_code",
}
COMPLAINT_TEXT_COLUMNS = ("description", "resolution")
COMPLAINT_FLAG_COLUMNS = ("reportable", "patient_involved")
NOTE_TYPES = ("investigation", "customer", "internal", "closure")


def _ts(v) -> Column:
    if v is None:
        return F.current_timestamp()
    if isinstance(v, Column):
        return v
    return F.to_timestamp(F.lit(str(v)))


def complaints(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, "complaints")


def codes(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, "complaint_codes")


def complaint_decode(df: DataFrame, code_table: DataFrame, keep: Sequence[str] = ("complaint_id",)) -> DataFrame:
    """Every coded column replaced by its label; complaints are never dropped or repeated."""
    out = decode_codes(df.select(*keep, *COMPLAINT_CODE_COLUMNS.values()), code_table, COMPLAINT_CODE_COLUMNS)
    return out.select(*keep, *COMPLAINT_CODE_COLUMNS.keys())


def complaint_flags(df: DataFrame) -> DataFrame:
    return df.select("complaint_id", *[normalize_flag(F.col(c)).alias(c) for c in COMPLAINT_FLAG_COLUMNS])


def complaint_redact(df: DataFrame, columns: Sequence[str] = COMPLAINT_TEXT_COLUMNS) -> DataFrame:
    """The text columns masked; every other column unchanged."""
    return df.select(*[redact(F.col(c)).alias(c) if c in columns else F.col(c) for c in df.columns])


def extract_since(df: DataFrame, mark: Column | str, scope: Sequence[int] | None = None) -> DataFrame:
    """Coded rows first loaded or changed at or after ``mark``, within the project scope."""
    out = df if scope is None else df.where(F.col("project_id").isin(list(scope)))
    m = mark if isinstance(mark, Column) else F.lit(mark)
    return incremental_extract(out, m.cast("timestamp_ntz"), ("loaded_at", "updated_at"))


# The harmonized table's columns for coded records.
HARMONIZED_CODED_SCHEMA = (
    "complaint_id BIGINT, source_id INT, project_id INT, status STRING, product STRING, failure STRING, "
    "region STRING, hazard STRING, outcome STRING, reportable STRING, patient_involved STRING, "
    "description STRING, resolution STRING, opened_at TIMESTAMP_NTZ, source_loaded_at TIMESTAMP_NTZ, "
    "source_updated_at TIMESTAMP_NTZ, run_id STRING, loaded_at TIMESTAMP, updated_at TIMESTAMP"
)


def harmonize_coded(batch: DataFrame, code_table: DataFrame, run_id: str, run_ts) -> DataFrame:
    """Coded rows in the harmonized shape: decoded, flags normalized, text masked."""
    decoded = decode_codes(batch, code_table, COMPLAINT_CODE_COLUMNS)
    clock = _ts(run_ts)
    shaped = decoded.select(
        "complaint_id",
        F.lit(CODED_SOURCE_ID).alias("source_id"),
        "project_id",
        *COMPLAINT_CODE_COLUMNS.keys(),
        *[normalize_flag(F.col(c)).alias(c) for c in COMPLAINT_FLAG_COLUMNS],
        *[redact(F.col(c)).alias(c) for c in COMPLAINT_TEXT_COLUMNS],
        "opened_at",
        F.col("loaded_at").alias("source_loaded_at"),
        F.col("updated_at").alias("source_updated_at"),
        F.lit(run_id).alias("run_id"),
        clock.alias("loaded_at"),
        clock.alias("updated_at"),
    )
    return conform_schema(shaped, HARMONIZED_CODED_SCHEMA)


def coded_load(
    spark: SparkSession,
    root: str,
    target: VersionedTable | BucketedTable,
    log: RunLog,
    run_id: str,
    run_ts,
    scope: Sequence[int] | None = None,
    mark: str | None = None,
    source: str = "coded",
    table_name: str = "complaints",
    offset_days: int = -3,
) -> DataFrame:
    """Audited incremental load of coded complaints into the harmonized table.

    The mark comes from the run log (last completed run, with look-back) unless given.
    The extract is decoded, flags normalized and text masked, then merged on
    (complaint_id, source_id) keeping each row's first ``loaded_at``. A ``BucketedTable``
    target rewrites only the complaint-id buckets the batch touches; a ``VersionedTable``
    target gets a complete new version.
    """
    if mark is None:
        mark = watermark_from_log(log.read(), source, table_name, offset_days).collect()[0].mark
    mark_lit = F.lit(mark).cast("timestamp")
    batch = extract_since(complaints(spark, root), mark_lit, scope)
    rows = harmonize_coded(batch, codes(spark, root), run_id, run_ts)

    def load(observe: Callable[[DataFrame], DataFrame]) -> None:
        keys = ["complaint_id", "source_id"]
        # The batch is staged once (and observed while it is written), then merged.
        staging = f"{target.root}_stage_{uuid.uuid4().hex[:12]}"
        batch = stage(observe(rows), staging)
        if isinstance(target, BucketedTable):
            target.merge(batch, keys, lambda cur, b: merge_preserve(cur, b, keys, _ts(run_ts)))
        elif target.exists():
            target.write(merge_preserve(target.read(), batch, keys, _ts(run_ts)))
        else:
            target.write(batch)
        remove_own_folder(spark, staging)

    audited_load(spark, log, run_id, "coded", source, table_name, mark_lit, load, "complaint_id")
    return target.read()


def changed_parents(complaints_df: DataFrame, notes: DataFrame, mark: Column | str) -> DataFrame:
    """Complaints changed since ``mark`` themselves (``record``) or through a note with text (``note``).

    The two key sets are unioned and joined to the complaints once (no per-key lookups and
    no OR-ed subqueries); notes of unknown complaints drop out in that join.
    """
    m = (mark if isinstance(mark, Column) else F.lit(mark)).cast("timestamp_ntz")
    rec = incremental_extract(complaints_df, m).select("complaint_id", F.lit(0).alias("why"))
    nts = notes.where(F.col("note_text").isNotNull() & ((F.col("created_at") >= m) | (F.col("edited_at") >= m)))
    nts = nts.select("complaint_id", F.lit(1).alias("why"))
    keys = rec.unionByName(nts).groupBy("complaint_id").agg(F.min("why").alias("why"))
    out = keys.join(complaints_df.select("complaint_id"), "complaint_id", "left_semi")
    return out.select("complaint_id", F.when(F.col("why") == 0, "record").otherwise("note").alias("reason"))


def note_streams(notes: DataFrame, keys: Sequence[str] = ("complaint_id",)) -> DataFrame:
    """Per complaint (or other ``keys``), each note type's texts joined by newlines in edit, creation, text order.

    Ordering happens inside the aggregate (``array_sort`` of (edited_at, created_at, text)
    structs), not by a sort before ``collect_list``, which Spark does not promise to keep.
    The gathered list holds one record's notes of one type. All four streams and the
    newest change time come from a single aggregation (``collect_list`` skips the NULLs
    that stand for other types and for notes without text).
    """
    has_text = F.col("note_text").isNotNull()
    aggs = []
    for t in NOTE_TYPES:
        note = F.struct(F.col("edited_at").alias("e"), F.col("created_at").alias("c"), F.col("note_text").alias("x"))
        item = F.when((F.col("note_type") == t) & has_text, note)
        texts = F.transform(F.array_sort(F.collect_list(item)), lambda s: s["x"])
        aggs.append(F.when(F.size(texts) > 0, F.array_join(texts, "\n")).alias(f"{t}_notes"))
    return notes.groupBy(*keys).agg(
        F.greatest(F.max("created_at"), F.max("edited_at")).alias("notes_changed_at"), *aggs
    )


def notes_summary() -> Column:
    """The streams of ``note_streams`` as one labelled text."""
    return labelled_concat([(t.upper(), F.col(f"{t}_notes")) for t in NOTE_TYPES])


def notes_load(
    spark: SparkSession,
    root: str,
    mark: str | None,
    full: bool,
    run_id: str,
    target: VersionedTable | BucketedTable | None = None,
    log: RunLog | None = None,
) -> DataFrame:
    """Attach four ordered note streams, a labelled summary and the decoded hazard per complaint.

    Parents are all complaints on a full run, else those changed since ``mark``. When a
    ``target`` is given the result is merged into it on complaint_id as one audited step
    of ``log`` (by default the run log kept beside the target).
    """
    comp = complaints(spark, root)
    notes = read_raw(spark, root, "complaint_notes")
    parents = comp.select("complaint_id") if full else changed_parents(comp, notes, mark).select("complaint_id")
    streams = note_streams(notes.join(parents, "complaint_id", "left_semi"))
    hazard = decode_codes(
        comp.join(parents, "complaint_id", "left_semi").select("complaint_id", "hazard_code"), codes(spark, root), {"hazard": "hazard_code"}
    )
    j = hazard.join(streams, "complaint_id", "left")
    cols = [f"{t}_notes" for t in NOTE_TYPES]
    summary = notes_summary()
    out = j.select(
        "complaint_id",
        *[redact(F.col(c)).alias(c) for c in cols],
        redact(summary).alias("all_notes"),
        "hazard",
        "notes_changed_at",
        F.lit(run_id).alias("run_id"),
    )
    if target is None:
        return out
    log = log or RunLog(spark, VersionedTable(spark, f"{target.root}_run_log"))

    def load(observe: Callable[[DataFrame], DataFrame]) -> None:
        staging = f"{target.root}_stage_{uuid.uuid4().hex[:12]}"
        batch = stage(observe(out), staging)
        if isinstance(target, BucketedTable):
            target.merge(batch, ["complaint_id"])
        elif target.exists():
            target.write(merge_upsert(target.read(), batch, ["complaint_id"]))
        else:
            target.write(batch)
        remove_own_folder(spark, staging)

    audited_load(spark, log, run_id, "notes", "notes", "complaint_notes", mark if not full else None, load, "complaint_id")
    return target.read()


# --------------------------------------------------------------------------- legacy attribute store

LEGACY_CODED_FIELDS = {101: "status", 102: "product", 103: "failure", 104: "region", 105: "hazard", 106: "outcome", 107: "part", 108: "evaluation"}
LEGACY_TEXT_FIELDS = {201: "text_1", 202: "text_2", 203: "text_3", 204: "text_4", 205: "text_5"}
LEGACY_DATE_FIELDS = {301: "date_1", 302: "date_2", 303: "date_3"}
LEGACY_FLAG_FIELDS = {401: "flag_1", 402: "flag_2"}
# Grid id -> (field holding a code, output column) for the row-1 grid values.
LEGACY_GRID_CODES = {5017: (501, "grid_part"), 5027: (502, "grid_evaluation")}
GRID_PART_FIELD, GRID_EVALUATION_FIELD, GRID_TEXT_FIELD = 501, 502, 503


def _latest_attr_cells(attrs: DataFrame) -> DataFrame:
    """Newest version of each cell, with the greatest text over all its versions alongside.

    A cell is (record, field, seq_no) outside grids and (record, grid, grid_row, field)
    inside them; ties on ``updated_at`` go to the greatest ``value_id``.
    """
    seq = F.when(F.col("grid_id").isNull(), F.col("seq_no"))
    return latest_cells(
        attrs,
        ["record_id", "field_id", seq, "grid_id", "grid_row"],
        ["updated_at", "value_id"],
        carry_max=["text_value"],
    )


def _decoded_cells(attrs: DataFrame, code_table: DataFrame) -> DataFrame:
    cells = _latest_attr_cells(attrs)
    return decode_codes(cells, code_table, {"code_name": "code_value"}, keep_codes=True)


def legacy_records(attrs: DataFrame, code_table: DataFrame, extra: Sequence[PivotColumn] = ()) -> DataFrame:
    """Wide legacy records rebuilt from attribute rows: one row per record_id.

    Coded fields take the greatest decoded name over their sequence numbers, text fields
    the greatest text over all versions (then masked), dates and flags the newest value.
    Every column, ``extra`` ones included, is built in the same single aggregate.
    """
    # no column holds text of a grid, so it is not carried through the aggregates
    texts = F.when(F.col("grid_id").isNull(), F.col("text_value"))
    cells = _decoded_cells(attrs.withColumn("text_value", texts), code_table)
    f, g, r = F.col("field_id"), F.col("grid_id"), F.col("grid_row")
    ng = g.isNull()
    cols = [PivotColumn(name, ng & (f == fid), F.col("code_name")) for fid, name in LEGACY_CODED_FIELDS.items()]
    cols += [PivotColumn(name, ng & (f == fid), F.col("max_text_value")) for fid, name in LEGACY_TEXT_FIELDS.items()]
    cols += [PivotColumn(name, ng & (f == fid), F.col("date_value")) for fid, name in LEGACY_DATE_FIELDS.items()]
    cols += [PivotColumn(name, ng & (f == fid), F.col("text_value")) for fid, name in LEGACY_FLAG_FIELDS.items()]
    cols += [PivotColumn(name, (g == gid) & (r == 1) & (f == fid), F.col("code_name")) for gid, (fid, name) in LEGACY_GRID_CODES.items()]
    wide = eav_pivot(cells, ["record_id"], [*cols, *extra])
    return wide.select(
        "record_id",
        F.lit(LEGACY_SOURCE_ID).alias("source_id"),
        *LEGACY_CODED_FIELDS.values(),
        *[redact(F.col(c)).alias(c) for c in LEGACY_TEXT_FIELDS.values()],
        *LEGACY_DATE_FIELDS.values(),
        *[normalize_flag(F.col(c)).alias(c) for c in LEGACY_FLAG_FIELDS.values()],
        *[name for _, name in LEGACY_GRID_CODES.values()],
        *[c.name for c in extra],
    )


def append_once(store: DataFrame | None, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose keys are not yet in ``store`` (an anti join), ready to append."""
    if store is None:
        return rows
    return rows.join(store.select(*keys), list(keys), "left_anti")


def legacy_load(spark: SparkSession, root: str, store: VersionedTable | BucketedTable | None = None) -> DataFrame:
    """Legacy records appended once to the harmonized store (keyed by record and source).

    With a ``BucketedTable`` store new records are appended as new files in their
    record-id buckets; existing records and files are never touched.
    """
    rows = legacy_records(read_raw(spark, root, "complaint_attrs"), codes(spark, root))
    if store is None:
        return rows
    keys = ["record_id", "source_id"]
    if isinstance(store, BucketedTable):
        store.append_new(rows, keys)
        return store.read()
    current = store.read() if store.exists() else None
    new = append_once(current, rows, keys)
    state = new if current is None else current.unionByName(new)
    store.write(state)
    return store.read()


def legacy_grid_rows(attrs: DataFrame, code_table: DataFrame, mark: Column | str) -> DataFrame:
    """Grid rows of records with any attribute changed since ``mark``, newest versions decoded."""
    m = (mark if isinstance(mark, Column) else F.lit(mark)).cast("timestamp_ntz")
    scope = attrs.where(F.col("updated_at") >= m).select("record_id").distinct()
    grid = attrs.where(F.col("grid_id").isNotNull()).join(scope, "record_id", "left_semi")
    cells = _decoded_cells(grid, code_table)
    f = F.col("field_id")
    return eav_pivot(
        cells,
        ["record_id", "grid_id", "grid_row"],
        [
            PivotColumn("part", f == GRID_PART_FIELD, F.col("code_name")),
            PivotColumn("evaluation", f == GRID_EVALUATION_FIELD, F.col("code_name")),
            PivotColumn("text", f == GRID_TEXT_FIELD, F.col("text_value")),
        ],
    )


# --------------------------------------------------------------------------- reprocessing


def range_backfill(
    spark: SparkSession,
    source: DataFrame,
    target: VersionedTable,
    key: str,
    width: int,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Reprocess history in half-open key ranges ``[k*width, (k+1)*width)`` with an audit row each.

    All ranges are transformed and merged in one distributed pass: the range number is a
    column (``floor(key / width)``), the merge is keyed, so every range is applied exactly
    once and a rerun changes nothing. Returns one audit row per non-empty range. Should the
    job fail, no new version is written, so raw text never replaces masked text.
    """
    bucket = F.floor(F.col(key) / F.lit(width)).cast("bigint")
    fixed = transform(source)
    current = target.read()
    state = merge_upsert(current, fixed.select(*current.columns), [key])
    target.write(state)
    audit = source.groupBy(bucket.alias("k")).agg(
        F.count(F.lit(1)).alias("rows"), F.min(key).alias("min_id"), F.max(key).alias("max_id")
    )
    return audit.select(
        (F.col("k") * width).alias("range_start"),
        ((F.col("k") + 1) * width).alias("range_end"),
        "rows",
        "min_id",
        "max_id",
    )


def keyed_reprocess(
    source: DataFrame,
    target: DataFrame,
    key_table: DataFrame,
    key: str,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Reprocess only keys listed in ``key_table`` and merge them; other rows are untouched.

    The key list is a table joined as a semi join, so it can hold any number of ids.
    """
    chosen = source.join(key_table.select(key).distinct(), key, "left_semi")
    return merge_upsert(target, transform(chosen).select(*target.columns), [key])


def map_text(df: DataFrame, columns: Sequence[str], cleaner: Callable[[str], str]) -> DataFrame:
    """Run a caller's per-string text cleaner over ``columns`` on the executors.

    The cleaner runs inside an Arrow-batched ``pandas_udf`` on each partition; NULL stays
    NULL and an exception fails the job instead of leaving raw text behind.
    """
    @pandas_udf("string")
    def _clean(s: pd.Series) -> pd.Series:
        return s.map(lambda v: None if v is None else cleaner(v))

    return df.select(*[_clean(F.col(c)).alias(c) if c in columns else F.col(c) for c in df.columns])


# --------------------------------------------------------------------------- record-level reports


def note_sequence_numbers(notes: DataFrame) -> DataFrame:
    """Number each complaint's notes from 1 by creation time, then by type, text and edit time."""
    w = Window.partitionBy("complaint_id").orderBy("created_at", "note_type", "note_text", "edited_at")
    numbered = notes.withColumn("seq_no", F.row_number().over(w))
    return numbered.select("complaint_id", "seq_no", "created_at", "note_type", "note_text")


def latest_note_per_type(notes: DataFrame) -> DataFrame:
    """Newest whole note per complaint and type: creation, then edit, then text (NULL lowest)."""
    return latest_per_key(notes, ["complaint_id", "note_type"], order=["created_at", "edited_at", "note_text"])


def complaint_row_hash(df: DataFrame) -> DataFrame:
    """MD5 fingerprint of project, status, product, failure and description joined by ``||``."""
    cols = [F.col(c) for c in ("project_id", "status_id", "product_code", "failure_code", "description")]
    return df.select("complaint_id", hash_key(cols).alias("row_hash"))


def random_split_parts(df: DataFrame, n: int = 3, seed: int = 42) -> DataFrame:
    """Assign every row to one of ``n`` equal-weight parts, repeatably for a seed.

    ``randomSplit`` draws per partition, so its parts can differ when the input is
    partitioned differently; a seeded hash of the key does not.
    """
    part = F.pmod(F.xxhash64(F.lit(seed), F.col("complaint_id")), F.lit(n)).cast("int")
    return df.select("complaint_id", part.alias("part"))


def complaints_by_product(comp: DataFrame, notes: DataFrame, code_table: DataFrame) -> DataFrame:
    """Complaints, distinct notes and reportable complaints per product code (NULL is a group).

    Notes are counted per complaint first, so the product aggregate never sees the
    complaint-by-note product; names come through the broadcast code table.
    """
    names = code_table.select(F.col("code_id"), F.coalesce(F.col("name"), F.lit("Unknown")).alias("name"))
    note_counts = notes.distinct().groupBy("complaint_id").agg(F.count(F.lit(1)).alias("n_notes"))
    base = comp.select(
        "complaint_id", "product_code", (normalize_flag(F.col("reportable")) == "Y").alias("rep")
    ).distinct()
    j = base.join(note_counts, "complaint_id", "left")
    g = j.groupBy("product_code").agg(
        F.count_distinct("complaint_id").alias("complaints"),
        F.coalesce(F.sum("n_notes"), F.lit(0)).cast("bigint").alias("notes"),
        F.count_distinct(F.when(F.col("rep"), F.col("complaint_id"))).alias("reportable"),
    )
    labelled = decode_codes(g, names, {"product": "product_code"}, keep_codes=True)
    return labelled.select(
        "product_code", F.coalesce(F.col("product"), F.lit("Unknown")).alias("product"), "complaints", "notes", "reportable"
    )


def project_top_products(comp: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most complained-about products per project, ties included."""
    counts = comp.where(F.col("product_code").isNotNull()).groupBy("project_id", "product_code").agg(
        F.count(F.lit(1)).alias("complaints")
    )
    w = Window.partitionBy("project_id").orderBy(F.desc("complaints"))
    return counts.withColumn("product_rank", F.rank().over(w).cast("int")).where(F.col("product_rank") <= n)


def complaint_monthly_summary(comp: DataFrame, min_count: int = 1) -> DataFrame:
    """Per project and month opened: counts, reportable, distinct products, mean load delay."""
    g = comp.groupBy("project_id", F.trunc(F.col("opened_at").cast("date"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("complaints"),
        F.count(F.when(normalize_flag(F.col("reportable")) == "Y", 1)).alias("reportable"),
        F.count_distinct("product_code").alias("products"),
        F.avg(seconds_between(F.col("loaded_at"), F.col("opened_at"))).alias("mean_load_delay_s"),
    )
    return g.where(F.col("complaints") >= min_count)


def code_table_check(code_table: DataFrame, comp: DataFrame, attrs: DataFrame) -> DataFrame:
    """Code ids that are repeated, lack a name, or are used but absent from the code table.

    Uses are counted from the complaints' six coded columns (a complaint counts once per
    column) and the attribute store's code values, all as one unioned aggregate.
    """
    per_code = code_table.groupBy("code_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(F.when(F.col("name").isNull() | (F.trim(F.col("name")) == ""), 1).otherwise(0)).alias("blank"),
    )
    used = None
    for c in COMPLAINT_CODE_COLUMNS.values():
        u = comp.select(F.col(c).alias("code_id")).where(F.col("code_id").isNotNull())
        used = u if used is None else used.unionByName(u)
    used = used.unionByName(attrs.select(F.col("code_value").alias("code_id")).where(F.col("code_id").isNotNull()))
    uses = used.groupBy("code_id").agg(F.count(F.lit(1)).alias("uses"))
    j = per_code.join(uses, "code_id", "full")
    problems = F.concat_ws(
        ",",
        F.when(F.col("copies") > 1, F.lit("repeated")),
        F.when(F.col("blank") == 1, F.lit("no_name")),
        F.when(F.col("copies").isNull(), F.lit("unknown")),
    )
    out = j.select("code_id", problems.alias("problem"), F.coalesce(F.col("uses"), F.lit(0)).alias("uses"))
    return out.where(F.col("problem") != "")

