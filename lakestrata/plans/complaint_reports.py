"""Reports over complaint records: unusual months, closing times, backlog, safety signals, missing fields, code usage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timeparse import micros_between
from ..operators.median import grouped_median
from .complaints import COMPLAINT_CODE_COLUMNS

REQUIRED = ("status_id", "product_code", "failure_code", "region_code", "reportable", "description")
_DAY = 86_400_000_000


def complaint_trend_alerts(comp: DataFrame, months: int = 12, deviations: int = 3, least: int = 3) -> DataFrame:
    """Months in which a product drew more complaints than its last ``months`` months let expect.

    A product's series starts with its first complaint, and months without complaints count
    as 0. The limit is the mean plus ``deviations`` standard deviations; it is compared in
    whole numbers, so rounding never decides.
    """
    month = F.trunc(F.col("opened_at").cast("date"), "month")
    dated = comp.select("product_code", month.alias("month")).where("month IS NOT NULL")
    counts = dated.where("product_code IS NOT NULL").groupBy("product_code", "month").agg(F.count("*").alias("complaints"))
    last = dated.agg(F.max("month")).first()[0]
    spans = counts.groupBy("product_code").agg(F.min("month").alias("first"))
    series = spans.select("product_code", F.explode(F.sequence("first", F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    series = series.join(counts, ["product_code", "month"], "left").fillna(0, ["complaints"])
    before = Window.partitionBy("product_code").orderBy("month").rowsBetween(-months, -1)
    n, c = F.lit(months), F.col("complaints")
    rows = series.withColumns({"seen": F.count("*").over(before), "total": F.sum(c).over(before), "squares": F.sum(c * c).over(before)})
    above, spread = n * c - F.col("total"), n * F.col("squares") - F.col("total") * F.col("total")
    alerts = rows.where((F.col("seen") == months) & (c >= least) & (above > 0) & (above * above > deviations**2 * spread))
    return alerts.select("product_code", "month", "complaints", (F.col("total") / n).alias("mean_before"), (F.sqrt(spread) / n).alias("sd_before"))


def complaint_closure_times(comp: DataFrame, notes: DataFrame) -> DataFrame:
    """Per project and quarter opened: complaints, those closed, their share, and median and longest days to close.

    A complaint is closed by its first note of type ``closure``.
    """
    closed = notes.where("note_type = 'closure'").groupBy("complaint_id").agg(F.min("created_at").alias("closed_at"))
    quarter = F.trunc(F.col("opened_at").cast("date"), "quarter")
    rows = comp.select("complaint_id", "project_id", quarter.alias("quarter"), "opened_at").join(closed, "complaint_id", "left")
    rows = rows.select("project_id", "quarter", F.col("closed_at").isNotNull().alias("closed"), micros_between(F.col("closed_at"), F.col("opened_at")).alias("taken"))
    keys = ["project_id", "quarter"]
    whole = rows.groupBy(*keys).agg(F.count("*").alias("complaints"), F.count_if("closed").alias("closed"), F.max("taken").alias("longest"))
    median = grouped_median(rows, keys, "taken", _DAY).toDF("p", "q", "median")
    both = whole.join(median, F.col("project_id").eqNullSafe(F.col("p")) & F.col("quarter").eqNullSafe(F.col("q")), "left")
    return both.select(*keys, "complaints", "closed", (F.col("closed") / F.col("complaints")).alias("closed_share"), (F.col("median") / _DAY).alias("median_days"), (F.col("longest") / _DAY).alias("longest_days"))


def complaint_backlog(comp: DataFrame, notes: DataFrame) -> DataFrame:
    """Per project and month: complaints opened and closed, those open at its end, and the mean days these have waited.

    A complaint is closed by its first note of type ``closure``, but not before it was opened.
    Every complaint counts once in the month it was opened and once in the month it was
    closed; running totals over a project's months then give what was open, so no complaint
    is repeated for the months it waited.
    """
    closed = notes.where("note_type = 'closure'").groupBy("complaint_id").agg(F.min("created_at").alias("closed_at"))
    rows = comp.where("opened_at IS NOT NULL").select("complaint_id", "project_id", "opened_at").join(closed, "complaint_id", "left")
    month = lambda at: F.trunc(at.cast("date"), "month")
    start = F.lit("1970-01-01").cast("timestamp_ntz")
    since = lambda at: micros_between(at, start).cast("decimal(20,0)")
    opening = F.struct(month(F.col("opened_at")).alias("month"), F.lit(1).alias("opened"), F.lit(0).alias("closed"), since(F.col("opened_at")).alias("since"))
    ending = F.struct(month(F.greatest("opened_at", "closed_at")).alias("month"), F.lit(0).alias("opened"), F.lit(1).alias("closed"), (-since(F.col("opened_at"))).alias("since"))
    changes = rows.select("project_id", F.explode(F.when(F.col("closed_at").isNull(), F.array(opening)).otherwise(F.array(opening, ending))).alias("c")).select("project_id", "c.*")
    changes = changes.groupBy("project_id", "month").agg(*[F.sum(c).alias(c) for c in ("opened", "closed", "since")])
    last = F.lit(comp.agg(F.max(month(F.col("opened_at")))).first()[0]).cast("date")
    spans = changes.groupBy("project_id").agg(F.min("month").alias("first"))
    months = spans.select("project_id", F.explode(F.sequence("first", last, F.expr("INTERVAL 1 MONTH"))).alias("month"), *[F.lit(0).alias(c) for c in ("opened", "closed", "since")])
    series = changes.where(F.col("month") <= last).unionByName(months).groupBy("project_id", "month").agg(*[F.sum(c).alias(c) for c in ("opened", "closed", "since")])
    so_far = Window.partitionBy("project_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    series = series.withColumns({"open_at_end": F.sum(F.col("opened") - F.col("closed")).over(so_far), "since": F.sum("since").over(so_far)})
    end = since(F.add_months("month", 1).cast("timestamp_ntz"))
    waited = (end * F.col("open_at_end") - F.col("since")).cast("double") / _DAY / F.col("open_at_end")
    return series.select("project_id", "month", "opened", "closed", "open_at_end", F.when(F.col("open_at_end") > 0, waited).alias("mean_open_days"))


def complaint_signals(comp: DataFrame, least: int = 3, least_ratio: float = 2.0, least_chi_square: float = 4.0) -> DataFrame:
    """Products with a failure reported far more often than for other products.

    ``ratio`` compares the failure's share of the product's complaints with its share of all
    others (NULL if no other product has it), and ``chi_square``, corrected for small counts,
    tells chance apart. Complaints are counted by pair first; all else works on these counts.
    A value at its limit qualifies: the limits give way by more than rounding can take.
    """
    pairs = comp.where("product_code IS NOT NULL AND failure_code IS NOT NULL").groupBy("product_code", "failure_code").agg(F.count("*").alias("a"))
    product = pairs.groupBy("product_code").agg(F.sum("a").alias("of_product"))
    failure = pairs.groupBy("failure_code").agg(F.sum("a").alias("of_failure"))
    n = F.lit(pairs.agg(F.sum("a")).first()[0]).cast("long")
    rows = pairs.where(F.col("a") >= least).join(product, "product_code").join(failure, "failure_code").where(F.col("of_product") < n)
    a, p, f = (F.col(c) for c in ("a", "of_product", "of_failure"))
    exact = lambda c: c.cast("decimal(19,0)")
    apart = F.abs(exact(a) * exact(n) - exact(p) * exact(f)).cast("double") - n / 2
    chi_square = n * F.pow(F.greatest(apart, F.lit(0.0)), F.lit(2)) / (p.cast("double") * (n - p) * f * (n - f))
    ratio = F.when(f > a, (a / p) / ((f - a) / (n - p)))
    near = 1 - 1e-12
    # where all complaints name the failure there is nothing to compare, and the ratio is 1
    rows = rows.where(f < n).select("product_code", "failure_code", a.alias("complaints"), (p.cast("double") * f / n).alias("expected"), ratio.alias("ratio"), chi_square.alias("chi_square"))
    return rows.where((F.col("ratio").isNull() | (F.col("ratio") >= least_ratio * near)) & (F.col("chi_square") >= least_chi_square * near))


#: Fields of a reported complaint, in order: their names in the header, and the columns they come from.
REPORT_FIELDS = {
    "record_id": "record_id", "source_id": "source_id", "opened": "opened_at", "product": "product",
    "hazard": "hazard", "outcome": "outcome", "description": "description", "resolution": "resolution",
}


def reportable_fields(rows: DataFrame) -> DataFrame:
    """The fields of complaints that must be reported, as text that needs no quoting.

    Separators and quotes are taken out of the texts, line breaks and tabs become spaces, and
    a missing value is an empty field.
    """
    plain = lambda c: F.translate(c, '\t\r\n|"', "   ")
    shown = {"record_id": F.col("record_id").cast("string"), "source_id": F.col("source_id").cast("string"), "opened": F.date_format("opened_at", "dd-MM-yyyy")}
    fields = [F.coalesce(shown.get(name, plain(F.col(c))), F.lit("")).alias(name) for name, c in REPORT_FIELDS.items()]
    return rows.where("reportable = 'Y'").select(F.struct("record_id", "source_id").alias("key"), F.struct(*fields).alias("fields"))


def split_incomplete(df: DataFrame, key: str, required: Sequence[str] = REQUIRED) -> tuple[DataFrame, DataFrame]:
    """Rows in which no required column is NULL, and (key, missing) of the others, with the names of what is missing."""
    complete = df.dropna(subset=list(required)).select(key, *required)
    missing = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in required])
    return complete, df.select(key, missing.alias("missing")).where("missing <> ''")


def code_usage(code_table: DataFrame, comp: DataFrame, attrs: DataFrame) -> DataFrame:
    """How many complaints and legacy records use each code, and when last; unused codes have 0.

    Uses are counted before they meet the code table, so a very common code is no burden.
    """
    held = F.array_distinct(F.array(*COMPLAINT_CODE_COLUMNS.values()))
    uses = comp.select(F.explode(held).alias("code_id"), "opened_at").groupBy("code_id").agg(F.count("*").alias("complaints"), F.max("opened_at").alias("last_used"))
    legacy = attrs.where("code_value IS NOT NULL").select(F.col("code_value").alias("code_id"), "record_id").distinct().groupBy("code_id").agg(F.count("record_id").alias("legacy_records"))
    out = code_table.join(uses, "code_id", "left").join(legacy, "code_id", "left")
    return out.select("code_id", "category", "name", "active", F.coalesce("complaints", F.lit(0)).alias("complaints"), "last_used", F.coalesce("legacy_records", F.lit(0)).alias("legacy_records"))
