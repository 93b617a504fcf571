"""The upload listing: which statements a run picks up, converts, skips or
cannot read, and which earlier conversions went stale."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statemint.functions.files import base_name, output_name


def scan_statement_files(files: DataFrame, extension: str = ".xlsx", keep=()) -> DataFrame:
    """Listed files a conversion run picks up: base name ending with the
    extension (case-sensitive), not starting with '.' or '_', and not empty.
    Paths are neither altered nor de-duplicated."""
    base = base_name("path")
    return files.where(
        base.endswith(extension) & ~base.startswith(".") & ~base.startswith("_") & (F.col("length") > 0)
    ).select("path", "length", "modification_time", *keep)


def output_names(files: DataFrame) -> DataFrame:
    """``path, output_name`` for every listed file."""
    return files.select("path", output_name("path").alias("output_name"))


def pending_files(scanned: DataFrame, manifest: DataFrame) -> DataFrame:
    """Scanned statements whose output name no manifest row holds (exact,
    case-sensitive); the manifest's path plays no part."""
    named = scanned.select("path", output_name("path").alias("output_name"))
    return named.join(manifest.select("output_name"), "output_name", "left_anti") \
        .select("path", "output_name")


def conversion_status(scanned: DataFrame, manifest: DataFrame, readable: DataFrame,
                      first_by: tuple[str, ...] = ("path",)) -> DataFrame:
    """One status per scanned statement: 'skipped' when its output name is
    in the manifest or an earlier pending statement (smallest ``first_by``,
    by default the path) has the same output name, else 'failed' when it
    is not among the distinct ``readable(path)``, else 'converted'.

    Returns ``path, output_name, status``.  The first statement per name is
    a grouped minimum joined back (a generic name shared by many folders is
    pre-aggregated).
    """
    order = F.struct(*[F.col(c).alias(f"k{i}") for i, c in enumerate(first_by)], F.col("path").alias("p"))
    named = scanned.select("path", output_name("path").alias("output_name"), order.alias("_order"))
    done = manifest.select("output_name").distinct().withColumn("in_manifest", F.lit(True))
    readable = readable.select("path").withColumn("readable", F.lit(True))
    pending = named.join(done, "output_name", "left").where(F.col("in_manifest").isNull())
    firsts = pending.groupBy("output_name").agg(F.min("_order").getField("p").alias("first_path"))
    ranked = pending.join(firsts, "output_name")
    status = (ranked.join(readable, "path", "left")
              .select("path", "output_name",
                      F.when(F.col("path") != F.col("first_path"), "skipped")
                      .when(F.col("readable").isNull(), "failed")
                      .otherwise("converted").alias("status")))
    skipped = named.join(done, "output_name", "left_semi").select(
        "path", "output_name", F.lit("skipped").alias("status"))
    return status.unionByName(skipped)


def conversion_summary(status: DataFrame) -> DataFrame:
    """Counts per status, all three present, and the ascending list of
    output names written on the 'converted' row."""
    totals = status.agg(
        F.count_if(F.col("status") == "converted").alias("converted"),
        F.count_if(F.col("status") == "skipped").alias("skipped"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.array_sort(F.collect_list(F.when(F.col("status") == "converted", F.col("output_name")))).alias("outputs"),
    )
    empty = F.array().cast("array<string>")
    rows = F.array(
        F.struct(F.lit("converted").alias("status"), F.col("converted").alias("files"), F.col("outputs").alias("outputs")),
        F.struct(F.lit("skipped").alias("status"), F.col("skipped").alias("files"), empty.alias("outputs")),
        F.struct(F.lit("failed").alias("status"), F.col("failed").alias("files"), empty.alias("outputs")),
    )
    return totals.select(F.inline(rows))


def unreadable_files(scanned: DataFrame, grid: DataFrame) -> DataFrame:
    """Scanned statements with no decoded grid rows, with a message naming
    the file; manifest membership plays no part."""
    return (scanned.join(grid.select("path"), "path", "left_anti")
            .select("path", output_name("path").alias("output_name"), "password_protected",
                    F.concat(F.lit("no sheet rows could be decoded from "), F.col("path"),
                             F.when(F.col("password_protected"), F.lit(" (password protected)"))
                             .otherwise(F.lit(""))).alias("error")))


def stale_conversions(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Manifest rows whose statement is gone from the listing, or was
    modified after it was converted."""
    listed = files.select("path", "modification_time")
    joined = manifest.select("output_name", "path", "converted_at").join(listed, "path", "left")
    reason = (F.when(F.col("modification_time").isNull(), "gone")
              .when(F.col("modification_time") > F.col("converted_at"), "modified"))
    return joined.select("output_name", "path", "converted_at", "modification_time",
                         reason.alias("reason")).where(F.col("reason").isNotNull())


def _row_digest(i: int):
    """Three independent 60-bit slices of a SHA-256 of the row, as numbers."""
    text = F.to_json(F.struct(F.col("row_no"), F.col("cells"), F.col("kinds")))
    h = F.sha2(text, 256)
    return F.conv(F.substring(h, 1 + 15 * i, 15), 16, 10).cast("decimal(38,0)")


def statement_copies(scanned: DataFrame, grid: DataFrame) -> DataFrame:
    """Statements whose grid repeats that of a smaller path.

    Each file gets an order-independent fingerprint: its row count and the
    sums of three 60-bit slices of a SHA-256 per distinct row.  Files with
    equal fingerprints form a group whose smallest path is the original;
    every other member is then checked row by row against the original, so
    a fingerprint collision can never report a false copy.
    """
    rows = grid.join(scanned.select("path"), "path", "left_semi") \
        .select("path", "row_no", "cells", "kinds").dropDuplicates(["path", "row_no"])
    prints = rows.groupBy("path").agg(
        F.count("*").alias("n_rows"),
        *[F.sum(_row_digest(i)).alias(f"h{i}") for i in range(3)],
    )
    fp = ["n_rows", "h0", "h1", "h2"]
    grouped = prints.withColumn("original_path", F.min("path").over(Window.partitionBy(*fp)))
    members = grouped.where(F.col("path") != F.col("original_path")).select("path", "original_path", "n_rows")
    mine = rows.join(members.select("path", "original_path"), "path")
    theirs = rows.select(F.col("path").alias("original_path"), "row_no",
                         F.col("cells").alias("o_cells"), F.col("kinds").alias("o_kinds"))
    same = (mine.join(theirs, ["original_path", "row_no"])
            .where(F.col("cells").eqNullSafe(F.col("o_cells")) & F.col("kinds").eqNullSafe(F.col("o_kinds")))
            .groupBy("path").agg(F.count("*").alias("equal_rows")))
    return (members.join(same, "path")
            .where(F.col("equal_rows") == F.col("n_rows"))
            .select("path", "original_path", "n_rows"))
