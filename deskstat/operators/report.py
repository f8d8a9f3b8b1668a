"""The seven tables of the yearly service report, and their building blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskstat.config import DEFAULT_RULES, KPI_LABELS, Rules
from deskstat.functions.timefmt import days, duration_label, percent_text, to_hours, turnaround_seconds
from deskstat.operators import metrics, sketches, threads
from deskstat.session import bounded_broadcast, cut_lineage

def _final() -> F.Column:
    return F.col("is_final_reply")


def _direct() -> F.Column:
    return F.col("is_direct_reply")


def _media() -> F.Column:
    return F.col("is_media")


def _count_by(rows: DataFrame, keys: list[str], cond: F.Column, by: list[str],
              name: str) -> DataFrame:
    return rows.where(cond).groupBy(*keys, *by).agg(F.count("*").alias(name))


def final_replies_by_area(rows: DataFrame, keys: list[str]) -> DataFrame:
    return _count_by(rows, keys, _final(), ["area"], "final_replies")


def assisted_by_area(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Final replies given with an area's help: neither direct nor media."""
    return _count_by(rows, keys, _final() & ~_direct() & ~_media(), ["area"], "queries")


def direct_by_area(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Final replies answered directly; media rows are not excluded."""
    return _count_by(rows, keys, _final() & _direct(), ["area"], "direct_replies")


def area_month_counts(rows: DataFrame, keys: list[str]) -> DataFrame:
    return _count_by(rows, keys, _final(), ["area", "month"], "replies")


def direct_by_month(rows: DataFrame, keys: list[str]) -> DataFrame:
    return _count_by(rows, keys, _final() & _direct(), ["month"], "replies")


def area_month_matrix(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Final replies per area in columns ``m01``..``m12``; NULL where none.

    One aggregation with a conditional count per month, so no month list has
    to be collected first and the columns are fixed.
    """
    month = F.col("month")
    return rows.where(_final()).groupBy(*keys, "area").agg(*[
        F.sum(F.when(month == m, F.lit(1))).cast("long").alias(f"m{m:02d}")
        for m in range(1, 13)
    ])


def avg_time_by_area(rows: DataFrame, keys: list[str], rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Mean turnaround per area of non-direct threads closed within the area cap."""
    spans = threads.area_thread_spans(rows, keys)
    t = F.col("turnaround_seconds")
    kept = spans.where((t > 0) & (t < days(rules.area_cap_days)))
    return (kept.groupBy(*keys, "area")
            .agg(F.count("*").alias("threads"), F.avg(t).alias("avg_seconds"))
            .withColumn("avg_label", duration_label(F.col("avg_seconds"))))


def area_workload(rows: DataFrame, keys: list[str], rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Assisted replies and mean turnaround of areas that have both (inner join).

    The two numbers come from different populations: reply messages on one
    side, non-direct threads on the other.
    """
    counts = assisted_by_area(rows, keys)
    means = avg_time_by_area(rows, keys, rules).drop("threads")
    return counts.join(means, [*keys, "area"], "inner").select(
        *keys, "area", "queries", "avg_seconds", "avg_label")


def media_population(rows: DataFrame, keys: list[str], rules: Rules = DEFAULT_RULES) -> DataFrame:
    t = F.col("turnaround_seconds")
    return threads.media_turnaround(rows, keys).where(
        (t > 0) & (t < days(rules.media_cap_days)))


def media_hours(rows: DataFrame, keys: list[str], rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Turnaround in hours of every media thread within the media cap: what the histogram counts."""
    return media_population(rows, keys, rules).select(*keys, "thread_key", to_hours(F.col("turnaround_seconds")).alias("hours"))


def media_summary(rows: DataFrame, keys: list[str], rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Mean, sample deviation, min, exact interpolated quartiles and max.

    The cap bounds the distinct durations per key (at most one per second of
    the cap), which bounds the exact percentile's state.
    """
    t = F.col("turnaround_seconds").cast("double")
    q = F.percentile(t, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    out = media_population(rows, keys, rules).groupBy(*keys).agg(
        F.avg(t).alias("mean_seconds"),
        F.stddev_samp(t).alias("std_seconds"),
        F.min(t).alias("min_seconds"),
        q.alias("_q"),
        F.max(t).alias("max_seconds"),
    )
    return out.select(
        *keys, "mean_seconds", "std_seconds", "min_seconds",
        F.col("_q")[0].alias("p25_seconds"), F.col("_q")[1].alias("p50_seconds"),
        F.col("_q")[2].alias("p75_seconds"), "max_seconds",
    )


def media_histogram(rows: DataFrame, keys: list[str], rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Media threads within the media cap in two-hour bins, every bin listed.

    Bins are labelled by their left edge 0, 2, ..., 56; the last bin is
    closed, so exactly 58 hours counts in bin 56. All bins of a key come from
    one conditional aggregation and are unpivoted, so empty bins and keys
    without media threads show 0 without any join.
    """
    n_bins = rules.histogram_last_edge_hours // rules.histogram_bin_hours
    in_media = F.col("is_media") & F.col("thread_key").isNotNull()
    spans = rows.groupBy(*keys, F.when(in_media, F.col("thread_key")).alias("_thread")).agg(
        F.min("sent_at").alias("first_sent"), F.max("sent_at").alias("last_sent"))
    t = turnaround_seconds(F.col("first_sent"), F.col("last_sent"))
    kept = (F.col("_thread").isNotNull() & (t > 0) & (t < days(rules.media_cap_days))
            & (to_hours(t) <= rules.histogram_last_edge_hours))
    # Each thread's bin (NULL when outside the population) is computed once,
    # so the per-bin counters compare a plain column.
    binned = spans.select(
        *keys, F.when(kept, F.least(F.floor(to_hours(t) / rules.histogram_bin_hours), F.lit(n_bins - 1))).alias("_bin"))
    counts = binned.groupBy(*keys).agg(*[
        F.count_if(F.col("_bin") == b).alias(f"b{b}") for b in range(n_bins)
    ])
    pairs = ", ".join(f"{b * rules.histogram_bin_hours}, b{b}" for b in range(n_bins))
    return counts.select(*keys, F.expr(f"stack({n_bins}, {pairs}) AS (hours, queries)")).select(
        *keys, F.col("hours").cast("int"), F.col("queries").cast("long"))


def general_statistics(rows: DataFrame, keys: list[str], rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Nine labelled metrics per key, values as text, in report order."""
    wide = (metrics.kpi_counts(rows, keys)
            .withColumn("share_text", percent_text(metrics.direct_percentage()))
            .join(metrics.follow_ups(rows, keys), keys, "left")
            .join(metrics.avg_close_time(rows, keys, rules), keys, "left"))
    values = [
        "emails", "distinct_queries", "crm_queries", "follow_ups", "final_replies",
        "direct_replies", "share_text", "media_queries", "avg_label",
    ]
    entries = ", ".join(
        f"{i + 1}, '{label}', CAST({col} AS STRING)"
        for i, (label, col) in enumerate(zip(KPI_LABELS, values)))
    return wide.select(*keys, F.expr(f"stack({len(values)}, {entries}) AS (position, metric, value)"))


def annual_report(rows: DataFrame, keys: list[str], rules: Rules = DEFAULT_RULES) -> dict[str, DataFrame]:
    """The seven report tables, keyed by table name, in report order."""
    return {
        "general_statistics": general_statistics(rows, keys, rules),
        "media_histogram": media_histogram(rows, keys, rules),
        "media_turnaround": threads.media_turnaround(rows, keys),
        "area_workload": area_workload(rows, keys, rules),
        "direct_by_area": direct_by_area(rows, keys),
        "area_month_matrix": area_month_matrix(rows, keys),
        "direct_by_month": direct_by_month(rows, keys),
    }


def approx_media_summary(rows: DataFrame, keys: list[str],
                         rules: Rules = DEFAULT_RULES) -> DataFrame:
    """As ``media_summary``, with quartiles from a bounded-memory sketch.

    Mean, deviation, minimum and maximum stay exact; only the quartiles are
    approximate, so no task has to hold every duration of a year.
    """
    t = F.col("turnaround_seconds")
    q = sketches.approx_percentiles(t, [0.25, 0.5, 0.75])
    out = media_population(rows, keys, rules).groupBy(*keys).agg(
        F.avg(t.cast("double")).alias("mean_seconds"),
        F.stddev_samp(t.cast("double")).alias("std_seconds"),
        F.min(t).cast("double").alias("min_seconds"),
        q.alias("_q"),
        F.max(t).cast("double").alias("max_seconds"),
    )
    return out.select(
        *keys, "mean_seconds", "std_seconds", "min_seconds",
        F.col("_q")[0].cast("double").alias("p25_seconds"),
        F.col("_q")[1].cast("double").alias("p50_seconds"),
        F.col("_q")[2].cast("double").alias("p75_seconds"), "max_seconds",
    )


def approx_turnaround_quantiles(rows: DataFrame, keys: list[str],
                                rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Median and 90th percentile of the per-area population of ``avg_time_by_area``."""
    spans = threads.area_thread_spans(rows, keys)
    t = F.col("turnaround_seconds")
    kept = spans.where((t > 0) & (t < days(rules.area_cap_days)))
    q = sketches.approx_percentiles(t, [0.5, 0.9])
    return kept.groupBy(*keys, "area").agg(F.count("*").alias("threads"), q.alias("_q")).select(
        *keys, "area", F.col("threads").cast("long"),
        F.col("_q")[0].cast("long").alias("p50_seconds"),
        F.col("_q")[1].cast("long").alias("p90_seconds"))


# Key columns of each report table, the order its rows are written in.
REPORT_ORDER: dict[str, tuple[str, ...]] = {
    "general_statistics": ("position",),
    "media_histogram": ("hours",),
    "media_turnaround": ("thread_key",),
    "area_workload": ("area",),
    "direct_by_area": ("area",),
    "area_month_matrix": ("area",),
    "direct_by_month": ("month",),
}

# Sheet name and column labels of each report table in the service report.
REPORT_SHEETS: dict[str, tuple[str, dict[str, str]]] = {
    "general_statistics": ("General Statistics", {"metric": "Metric"}),
    "media_histogram": ("Media Statistics", {"hours": "Hours", "queries": "Number of queries"}),
    "media_turnaround": ("All media queries", {"thread_key": "new_ID", "turnaround_text": "delta"}),
    "area_workload": ("Queries per BA", {"area": "BA", "queries": "Number of queries",
                                         "avg_label": "Avg time needed"}),
    "direct_by_area": ("Queries answered directly", {"area": "BA",
                                                     "direct_replies": "Direct replies"}),
    "area_month_matrix": ("Queries BA per month", {"area": "BA"}),
    "direct_by_month": ("Direct replies over time", {"month": "months", "replies": "N. replies"}),
}


def report_sheets(tables: dict[str, DataFrame], archive_year: int,
                  keys: tuple[str, ...] = ()) -> dict[str, DataFrame]:
    """One archive year's tables as the service report's labelled sheets.

    Columns are selected and renamed to the report's labels; the metric
    values of the first sheet go under a column named after the year, and the
    month sheet keeps one column per month that has a reply (labelled with
    the month number), as the report's pivot does.
    """
    out = {}
    for name, df in tables.items():
        sheet, labels = REPORT_SHEETS[name]
        year_rows = df.where(F.col("archive_year") == archive_year)
        if name == "general_statistics":
            labels = {**labels, "value": str(archive_year)}
        elif name == "area_month_matrix":
            months = [c for c in df.columns if c.startswith("m") and c[1:].isdigit()]
            seen = year_rows.agg(*[F.count(c).alias(c) for c in months]).first()
            labels = {**labels, **{c: str(int(c[1:])) for c in months if seen and seen[c]}}
        order = [F.col(c) for c in (*keys, *REPORT_ORDER[name])]
        view = year_rows.orderBy(*order).select(
            *keys, *[F.col(c).alias(label) for c, label in labels.items()])
        out[sheet] = view
    return out


def numbered(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Add ``line``, which numbers the rows of each key from 1 in the order of a column.

    Rows are split by range and numbered within each part; the counts of the
    parts before give the rest, so no task sorts all rows of a key.
    """
    parts = cut_lineage(df.repartitionByRange(*keys, order).withColumn("_part", F.spark_partition_id()), "lines")
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (parts.groupBy(*keys, "_part").agg(F.count("*").alias("_n"))
               .select(*keys, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    in_part = F.row_number().over(Window.partitionBy(*keys, "_part").orderBy(order))
    return (parts.withColumn("_line", in_part).join(bounded_broadcast(offsets), [*keys, "_part"])
            .withColumn("line", (F.col("_line") + F.col("_before")).cast("int"))
            .drop("_part", "_line", "_before"))


def sheet_cells(tables: dict[str, DataFrame], keys: list[str]) -> DataFrame:
    """The report tables as cells of labelled sheets: sheet, line, label, heading and value.

    Line 0 of every sheet holds its headings, so a sheet without lines keeps
    them; there ``label`` is the heading of the labels and ``value`` is NULL.
    """
    archives = cut_lineage(tables["general_statistics"].select(*keys).distinct(), "archives")
    cells = []
    for name, df in tables.items():
        sheet, labels = REPORT_SHEETS[name]
        (label, label_heading), *columns = labels.items()
        headings = {column: F.lit(heading) for column, heading in columns}
        if name == "general_statistics":
            headings = {"value": F.col("archive_year").cast("string")}
        elif name == "area_month_matrix":
            headings = {f"m{m:02d}": F.lit(str(m)) for m in range(1, 13)}
        # Only this sheet grows with the mail; the others have a line per area, month or less.
        order = REPORT_ORDER[name][0]
        if name == "media_turnaround":
            lines = numbered(df, keys, order)
        else:
            lines = df.withColumn("line", F.row_number().over(Window.partitionBy(*keys).orderBy(order)))
        values = F.array(*[F.struct(heading.alias("heading"), F.col(column).cast("string").alias("value"))
                           for column, heading in headings.items()])
        cells.append(lines.select(*keys, F.lit(sheet).alias("sheet"), "line",
                                  F.col(label).cast("string").alias("label"), F.inline(values))
                     .where(F.col("value").isNotNull()))
        cells.append(archives.select(
            *keys, F.lit(sheet).alias("sheet"), F.lit(0).alias("line"), F.lit(label_heading).alias("label"),
            F.explode(F.array(*headings.values())).alias("heading"), F.lit(None).cast("string").alias("value")))
    out = cells[0]
    for more in cells[1:]:
        out = out.unionByName(more)
    return out
