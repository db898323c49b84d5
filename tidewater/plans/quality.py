"""Delivery quality and keyed merging of daily effort files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.session import list_names, path_exists
from tidewater.sources.effort import parsed_date, reject_reason

KEY = ["date", "lat_bin", "lon_bin", "mmsi"]


def file_day(col: str = "source_file"):
    """The yyyy-MM-dd day written in a daily file name."""
    return F.try_to_date(F.regexp_extract(F.col(col), r"([0-9]{4}-[0-9]{2}-[0-9]{2})", 1),
                         "yyyy-MM-dd")


def effort_file_audit(effort: DataFrame) -> DataFrame:
    """Per delivered file: rows, rejected, late, NULL hours, repeats and restated keys.

    Identical rows are collapsed first (one shuffle on all columns, with the
    count kept), so every later step works on distinct rows; the restated
    test is a window over the effort key, whose groups are small.
    """
    cols = ["date", "lat_bin", "lon_bin", "mmsi", "fishing_hours", "source_file"]
    distinct = effort.groupBy(*cols).agg(F.count(F.lit(1)).alias("c"))
    d = distinct.withColumns({"file_day": file_day(), "reason": reject_reason(),
                              "day": parsed_date("date")})
    ok = F.col("reason").isNull()
    key_w = Window.partitionBy(*KEY)
    first_day = F.min(F.when(ok, F.col("file_day"))).over(key_w)
    d = d.withColumn("first_day", F.when(ok, first_day))
    return d.groupBy("source_file").agg(
        F.first("file_day").alias("file_day"),
        F.sum("c").alias("n_rows"),
        F.sum(F.when(~ok, F.col("c")).otherwise(0)).alias("n_rejected"),
        F.sum(F.when(ok & (F.col("day") < F.col("file_day")), F.col("c")).otherwise(0)).alias("n_late"),
        F.sum(F.when(ok & F.col("fishing_hours").isNull(), F.col("c")).otherwise(0)).alias("n_null_hours"),
        (F.sum("c") - F.count(F.lit(1))).alias("n_repeats"),
        F.sum(F.when(ok & (F.col("file_day") > F.col("first_day")), F.col("c")).otherwise(0))
        .alias("n_restated"),
    ).select("source_file", "file_day", *[F.col(c).cast("bigint") for c in
             ["n_rows", "n_rejected", "n_late", "n_null_hours", "n_repeats", "n_restated"]])


def _merge_key_values(rows: DataFrame) -> DataFrame:
    """Reduce rows to one per key: latest file wins, then the largest non-NULL hours.

    ``max(struct(file_day, hours, source_file))`` is associative, commutative
    and idempotent, so merging in any grouping of runs, or re-applying a run,
    gives the same table. NULL hours sort below every value, so NULL wins only
    when the latest file has nothing else for the key.
    """
    best = F.max(F.struct("file_day", "fishing_hours", "source_file")).alias("best")
    red = rows.groupBy(*KEY).agg(best)
    return red.select(*KEY, F.col("best.file_day").alias("file_day"),
                      F.col("best.fishing_hours").alias("fishing_hours"),
                      F.col("best.source_file").alias("source_file"))


def _usable_updates(effort: DataFrame) -> DataFrame:
    return (effort.withColumn("reason", reject_reason()).filter(F.col("reason").isNull())
            .select(parsed_date("date").alias("date"), "lat_bin", "lon_bin", "mmsi",
                    "fishing_hours", "source_file", file_day().alias("file_day")))


class EffortMerge:
    """A keyed effort table under ``target_dir``, stored by year of the effort date.

    ``apply(rows)`` merges delivered rows into the table: only the year
    partitions the run touches are read, merged and rewritten (dynamic
    partition overwrite), then the names of the applied files are recorded.
    The merge is a max per key, so applying a file again changes nothing, and
    a stop between the data write and the record is repaired by re-applying.
    :meth:`pending` lists the files not yet applied, to resume after a stop.
    """

    def __init__(self, spark: SparkSession, target_dir: str):
        self.spark = spark
        self.table_path = os.path.join(target_dir, "table")
        self.files_path = os.path.join(target_dir, "applied_files")

    def current(self) -> DataFrame | None:
        if not any(n.startswith("year=") for n in list_names(self.spark, self.table_path)):
            return None
        return self.spark.read.parquet(self.table_path)

    def applied_files(self) -> DataFrame | None:
        if not path_exists(self.spark, os.path.join(self.files_path, "_SUCCESS")):
            return None
        return self.spark.read.parquet(self.files_path)

    def pending(self, effort: DataFrame) -> DataFrame:
        files = effort.select("source_file").distinct()
        done = self.applied_files()
        return files if done is None else files.join(done, "source_file", "left_anti")

    def apply(self, effort: DataFrame) -> None:
        updates = _usable_updates(effort).withColumn("year", F.year("date"))
        years = [r[0] for r in updates.select("year").distinct().collect()]
        if years:
            self._merge(updates, years)
        files = effort.select("source_file").distinct()
        done = self.applied_files()
        if done is not None:
            files = files.unionByName(done).distinct()
        files.checkpoint().write.mode("overwrite").parquet(self.files_path)

    def _merge(self, updates: DataFrame, years: list[int]) -> None:
        cur = self.current()
        rows = updates.drop("year")
        if cur is not None:
            old = cur.filter(F.col("year").isin(years)).drop("year")
            rows = old.select(*rows.columns).unionByName(rows)
        merged = _merge_key_values(rows).withColumn("year", F.year("date"))
        # materialise before overwriting the partitions it was read from
        staged = merged.checkpoint()
        (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("year").parquet(self.table_path))


def effort_upsert_merge(effort: DataFrame, target_dir: str, runs: int = 3) -> DataFrame:
    """Apply the delivered files to the keyed table in ``target_dir``, in ``runs`` runs ordered by file day.

    Files that the table already holds are skipped, so a stopped merge goes on where it ended.
    """
    merge = EffortMerge(effort.sparkSession, target_dir)
    columns = ["date", "lat_bin", "lon_bin", "mmsi", "fishing_hours", "source_file"]
    if merge.applied_files() is not None:
        # a copy of the list, as every run replaces the record it comes from
        effort = effort.join(merge.pending(effort).checkpoint(), "source_file", "left_semi")
    days = effort.select(file_day().alias("d")).agg(F.min("d").alias("lo"), F.max("d").alias("hi")).first()
    span = (days["hi"] - days["lo"]).days + 1 if days["lo"] else 0
    step = max(1, -(-span // runs))
    tagged = effort.withColumn("_run", (F.datediff(file_day(), F.lit(days["lo"]).cast("date")) / step).cast("int"))
    for r in range(runs if span else 0):
        merge.apply(tagged.filter(F.col("_run") == r).drop("_run"))
    out = merge.current()
    return (_usable_updates(effort).limit(0) if out is None else out).select(*columns)


# Reference SQL (DuckDB) for the file audit and the keyed merge, used by the tests.
_OK = """(regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
          AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
          AND lat_bin BETWEEN -900 AND 899 AND lon_bin BETWEEN -1800 AND 1799
          AND mmsi IS NOT NULL)"""

EFFORT_FILE_AUDIT_SQL = f"""
WITH r AS (SELECT *, CAST(regexp_extract(source_file, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) AS DATE) AS fday,
                  COALESCE({_OK}, FALSE) AS ok FROM effort_daily),
k AS (SELECT *, MIN(CASE WHEN ok THEN fday END) OVER (PARTITION BY date, lat_bin, lon_bin, mmsi) AS first_day FROM r),
d AS (SELECT source_file, COUNT(*) AS nd FROM (SELECT DISTINCT * FROM effort_daily) GROUP BY source_file)
SELECT k.source_file, MIN(fday) AS file_day, COUNT(*) AS n_rows,
       SUM(CASE WHEN NOT ok THEN 1 ELSE 0 END)::BIGINT AS n_rejected,
       SUM(CASE WHEN ok AND CAST(strptime(date, '%Y-%m-%d') AS DATE) < fday THEN 1 ELSE 0 END)::BIGINT AS n_late,
       SUM(CASE WHEN ok AND fishing_hours IS NULL THEN 1 ELSE 0 END)::BIGINT AS n_null_hours,
       (COUNT(*) - MIN(d.nd))::BIGINT AS n_repeats,
       SUM(CASE WHEN ok AND fday > first_day THEN 1 ELSE 0 END)::BIGINT AS n_restated
FROM k JOIN d USING (source_file) GROUP BY k.source_file
"""

EFFORT_UPSERT_MERGE_SQL = f"""
WITH r AS (SELECT CAST(strptime(date, '%Y-%m-%d') AS DATE) AS date, lat_bin, lon_bin, mmsi, fishing_hours,
                  source_file, CAST(regexp_extract(source_file, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) AS DATE) AS fday
           FROM effort_daily WHERE COALESCE({_OK}, FALSE)),
w AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY date, lat_bin, lon_bin, mmsi
                                   ORDER BY fday DESC, fishing_hours DESC NULLS LAST) AS rn FROM r)
SELECT date, lat_bin, lon_bin, mmsi, fishing_hours, source_file FROM w WHERE rn = 1
"""
