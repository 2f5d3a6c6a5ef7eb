"""Loads a folder of raw establishment text files into a warehouse.

Files come in two layouts (see ``regiolq.sources.text_files``), with columns in
any order, and quoted values may hold separators, doubled quotes and line
breaks. A file that can't be used doesn't stop the others: it is listed with
the reason in the table ``refused_files``.

The rows lie in ``file_establishments``, partitioned by year and file. A log of
all files with their size and time decides what a run reads: only files that
are new or have changed, and their earlier rows are replaced. The log is
written last, so a run that was stopped is redone. Files that left the folder
keep their rows. Spark's readers pass over files of 0 bytes and those whose name
begins with "_" or "."; such files are neither loaded nor listed.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from regiolq.functions.codes import base_name
from regiolq.operators import conform as C
from regiolq.plans.warehouse import NO_VALUE, Warehouse
from regiolq.sizing import bounded_broadcast
from regiolq.sources import tables as T
from regiolq.sources.text_files import LAYOUT_OPTIONS

ROWS, REFUSED, LOG = "file_establishments", "refused_files", "_files"
# Needed columns of each layout: the name in the file's header and ours.
HEADERS = {
    "txt": {"Município": T.TXT_MUNICIPIO, "CNAE 2.0 Classe": T.TXT_CLASSE},
    "csv": {"ano": T.CSV_ANO, "id_municipio": T.CSV_MUNICIPIO, "cnae_2": T.CSV_CLASSE},
}
# Most files of a run whose headers are sent to every task.
MOST_FILES = 1_000_000
FILE = "_metadata.file_path"


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every file below a folder: file (as Spark names it in metadata), path,
    source_path (from the folder on), layout (its extension), changed_at and
    size. No content is read."""
    root = spark._jvm.org.apache.hadoop.fs.Path(folder).toUri().getPath().rstrip("/") + "/"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    path = F.url_decode(F.replace(F.col("file"), F.lit("+"), F.lit("%2B")))  # file names in metadata are encoded
    after = F.expr(f"instr(path, '{root}') + {len(root)}")
    return (
        files.select(F.col(FILE).alias("file"), F.col("modificationTime").alias("changed_at"), F.col("length").alias("size"))
        .withColumn("path", path).withColumn("source_path", F.substring("path", after, F.length("path")))
        .withColumn("layout", F.regexp_extract("path", r"\.([^./]*)$", 1))
    )


def _literal(path: str) -> str:
    """A path that readers don't take for a pattern."""
    return re.sub(r"([\\*?{}\[\]])", r"\\\1", path)


def _columns(line: Column, layout: str) -> Column:
    """The column names in a header line."""
    sep = LAYOUT_OPTIONS[layout]["sep"]
    fields = F.regexp_extract_all(F.replace(line, F.lit("\ufeff"), F.lit("")), F.lit(rf'(?:^|{sep})("(?:[^"]|"")*"|[^{sep}]*)'), 1)
    return F.transform(fields, lambda c: F.trim(F.trim(c, F.lit('"'))))


def read_headers(spark: SparkSession, files: DataFrame) -> DataFrame:
    """``files`` with the places of the needed columns (from 1), and for files
    that can't be used the ``reason``."""
    usable = [_literal(r.path) for r in files.where(F.col("layout").isin(*HEADERS)).select("path").collect()]
    order = F.monotonically_increasing_id()  # grows along a file within its first split
    lines = reduce(DataFrame.union, (
        spark.read.text(usable[i : i + 10_000]).where("_metadata.file_block_start = 0 AND value <> ''").select(F.col(FILE).alias("file"), "value", order.alias("line"))
        for i in range(0, len(usable), 10_000)
    )) if usable else spark.createDataFrame([], "file string, value string, line long")
    first = lines.groupBy("file").agg(F.min_by("value", "line").alias("header"))
    # The text reader passes bytes on as they are.
    latin = F.decode(F.col("header").cast("binary"), "ISO-8859-1")
    columns = F.when(F.col("layout") == "txt", _columns(latin, "txt")).when(F.col("layout") == "csv", _columns(F.col("header"), "csv"))
    found = files.join(first, "file", "left").withColumn("columns", columns)
    places, missing = F.lit(None), F.lit(None)
    for layout, names in HEADERS.items():
        here = F.col("layout") == layout
        absent = F.array_except(F.array(*map(F.lit, names)), F.coalesce("columns", F.array().cast("array<string>")))
        places = F.when(here, F.array(*(F.array_position("columns", F.lit(n)).cast("int") for n in names))).otherwise(places)
        missing = F.when(here & (F.size(absent) > 0), F.concat(F.lit("missing columns: "), F.array_join(absent, ", "))).otherwise(missing)
    unsupported = F.concat(F.lit("unsupported extension: "), "layout")
    reason = F.when(~F.col("layout").isin(*HEADERS), unsupported).when(F.col("header").isNull(), "empty file").otherwise(missing)
    return found.select(*files.columns, places.alias("places"), F.size("columns").alias("width"), reason.alias("reason"))


def read_rows(spark: SparkSession, headers: DataFrame, layout: str) -> DataFrame | None:
    """The conformed rows of the usable files of one layout. A file is read as
    a stream by one task, since a quoted line break hides where records end."""
    own = headers.where(F.col("reason").isNull() & (F.col("layout") == layout))
    files = own.select("path", "width").collect()
    if not files:
        return None
    names = [f"c{i}" for i in range(max(f.width for f in files))]
    options = {**LAYOUT_OPTIONS[layout], "header": True, "multiLine": True, "quote": '"', "escape": '"'}
    rows = spark.read.options(**options).schema(", ".join(f"{n} string" for n in names)).csv([_literal(f.path) for f in files])
    rows = rows.select(F.col(FILE).alias("file"), F.array(*names).alias("fields"))
    places = bounded_broadcast(own.select("file", "source_path", "places"), MOST_FILES, "file headers")
    values = [F.nullif(F.get("fields", F.col("places")[i] - 1), F.lit("")).alias(c) for i, c in enumerate(HEADERS[layout].values())]
    jobs = F.lit(None).cast("string").alias(T.TXT_JOBS if layout == "txt" else T.CSV_JOBS)
    named = rows.join(places, "file").select("source_path", base_name("source_path").alias("file_name"), *values, jobs)
    conformed = C.conform_txt(named, ("source_path",)) if layout == "txt" else C.conform_csv(named, keep=("source_path",))
    return conformed.select("source_path", "ano", "id_municipio", "classe")


def ingest_files(spark: SparkSession, folder: str, wh: Warehouse) -> int:
    """Load the files of ``folder`` that are new or have changed; returns how
    many these were."""
    files, before = list_files(spark, folder), wh.read_version(LOG)
    if before is not None:
        files = files.join(before.select("source_path", "changed_at", "size"), ["source_path", "changed_at", "size"], "left_anti")
    headers = read_headers(spark, files).persist()
    changed = {r.source_path for r in headers.select("source_path").collect()}
    if not changed:
        return 0
    parts = [rows for rows in (read_rows(spark, headers, layout) for layout in HEADERS) if rows is not None]
    written: set[str] = set()
    if parts:
        seen = Observation()
        place = F.concat(F.lit("ano="), F.coalesce(F.col("ano").cast("string"), F.lit(NO_VALUE)), F.lit("/source_path="), "source_path")
        (
            reduce(DataFrame.unionByName, parts).observe(seen, F.collect_set(place).alias("places"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("ano", "source_path").parquet(wh.path(ROWS))
        )
        written = set(seen.get["places"])
    # Years that a file no longer has rows of.
    stale = (path for (year, file), path in wh.partitions(ROWS, 2).items() if file.partition("=")[2] in changed and f"{year}/{file}" not in written)
    wh.clear(ROWS, stale)
    now = headers.select("source_path", "changed_at", "size", "reason")
    if before is not None:
        now = now.unionByName(before.join(headers.select("source_path"), "source_path", "left_anti"))
    wh.replace(now.where("reason IS NOT NULL").select("source_path", "reason"), REFUSED)
    wh.save_version(now, LOG)
    headers.unpersist()
    return len(changed)
