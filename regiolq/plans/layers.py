"""Layer jobs: bronze (raw deliveries as columnar rows), silver (dimensions
and conformed rows), gold (checked dimensions, six facts, six serving
tables), and the jobs that chain or refresh them.

Every job takes a ``Study`` (the delivered tables) and a ``Warehouse`` (the
output root), writes with overwrite semantics so a rerun replaces instead of
appending, and lets errors propagate so a failing step fails the job.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regiolq.functions.codes import year_from_filename
from regiolq.model import Study
from regiolq.operators import deliveries as D
from regiolq.operators import dimensions as DIM
from regiolq.operators import quality as QA
from regiolq.operators import quotient as Q
from regiolq.operators import serving as S
from regiolq.operators.conform import drop_sentinel
from regiolq.plans.warehouse import Warehouse, open_partitions, run_concurrently
from regiolq.sources import tables as T
from regiolq.sources.text_files import file_layout

log = logging.getLogger(__name__)

DIMENSION_TABLES = ("dim_uf", "dim_mesorregiao", "dim_microrregiao", "dim_municipio", "dim_cnae")


class KeyCheckError(RuntimeError):
    """A dimension has null or repeated keys; nothing was loaded."""


def _counts(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(list(counts.items()), "table_name string, rows bigint")


# -- bronze ---------------------------------------------------------------------
def check_extensions(study: Study) -> None:
    """Fail, naming the file, when a delivered base name is neither .txt nor .csv."""
    names = study.manifest.select("file_name").distinct()
    bad = names.where(~F.col("file_name").rlike(r"\.(txt|csv)$")).agg(F.count("*").alias("n"), F.min("file_name").alias("first")).first()
    if bad["n"]:
        log.error("%d delivered file names are neither .txt nor .csv", bad["n"])
        file_layout(bad["first"])


def bronze_rows(study: Study, deliveries: DataFrame | None = None) -> DataFrame:
    """Current raw rows of both layouts, sentinel rows of the semicolon layout
    dropped: file_name, layout, ano_text, municipio, classe, jobs_text."""

    def shape(layout: str, ano: Column, municipio: str, classe: str, jobs: str) -> Callable[[DataFrame], DataFrame]:
        return lambda rows: (drop_sentinel(rows) if layout == "txt" else rows).select(
            "file_name", F.lit(layout).alias("layout"), ano.alias("ano_text"), F.col(municipio).alias("municipio"), F.col(classe).alias("classe"),
            F.col(jobs).alias("jobs_text"),
        )

    return study._all_layouts(
        shape("txt", F.lit(None).cast("string"), T.TXT_MUNICIPIO, T.TXT_CLASSE, T.TXT_JOBS),
        shape("csv", F.col(T.CSV_ANO), T.CSV_MUNICIPIO, T.CSV_CLASSE, T.CSV_JOBS), deliveries,
    )


def bronze_job(study: Study, wh: Warehouse, deliveries: DataFrame | None = None, whole: bool = False) -> int:
    """Bring the bronze table, one partition per base file name, in line with
    the deliveries: files that are new or delivered again are replaced, files
    that are gone lose their rows, others stay untouched."""
    check_extensions(study)
    changes = Changes.since(study, wh, BRONZE_LOG, deliveries, whole)
    files = changes.rows.select("file_name").distinct()
    touched = changes.deliveries.join(files, "file_name", "left_semi")
    if whole or changes.years:
        with open_partitions(study.spark):
            (
                bronze_rows(study, F.broadcast(touched)).write.mode("overwrite")
                .option("partitionOverwriteMode", "static" if whole else "dynamic")
                .partitionBy("file_name")
                .parquet(wh.path("bronze"))
            )
        gone = {f"file_name={r.file_name}" for r in files.join(changes.deliveries, "file_name", "left_anti").collect()}
        wh.clear("bronze", (path for (name,), path in wh.partitions("bronze").items() if name in gone))
        changes.save()
    return wh.read("bronze").count()


# -- silver ---------------------------------------------------------------------
def dimension_tables(study: Study) -> dict[str, DataFrame]:
    tables = dict(study.geography.tables())
    tables["dim_cnae"] = study.industry
    return tables


def silver_job(study: Study, wh: Warehouse, deliveries: DataFrame | None = None, whole: bool = False) -> dict[str, int]:
    """Dimensions with text keys, the year dimension, the conformed
    establishments partitioned by year, and beside them the rows that will not
    reach the facts. Only years whose deliveries have changed since the last run
    are written, all of them with ``whole`` or after a change of a dimension.
    Returns rows per table."""
    check_keys(study)
    write_rows(study, wh, deliveries, whole)
    tables = {**dimension_tables(study), "dim_ano": DIM.year_dimension(study.spark)}

    def write(name: str) -> int:
        wh.replace(tables[name], name)
        return wh.read(name).count()

    counts = run_concurrently({name: (lambda n=name: write(n)) for name in tables})
    return {**counts, "establishments": wh.read("establishments").count()}


def write_rows(study: Study, wh: Warehouse, deliveries: DataFrame | None = None, whole: bool = False) -> None:
    """The row-level silver tables of the years that have changed."""
    changes = Changes.since(study, wh, SILVER_LOG, deliveries, whole)
    if not changes.years:
        return
    touched = changes.touched()
    options = {"bounded": False, "whole": whole, "years": changes.years}
    rows = study.conformed_with_file(touched).select("ano", "id_municipio", "classe")
    wh.replace_years(rows.where(in_years(changes.years)), "establishments", **options)
    rejected = QA.rejected_rows(study.annotated_rows(touched), study.geography.municipio, study.municipality_keys, study.industry_keys)
    wh.replace_years(rejected.where(in_years(changes.years)), "rejected_rows", **options)
    changes.save()


# -- gold -----------------------------------------------------------------------
def check_keys(study: Study) -> None:
    """Fail before loading when a dimension has null or repeated keys."""
    bad = QA.primary_key_check(QA.dimension_keys(study.geography, study.industry)).persist()
    n = bad.count()
    if n:
        raise KeyCheckError(f"dimension key check failed for {n} keys, the first being {tuple(bad.first())}")
    bad.unpersist()


def dimension_load(study: Study, wh: Warehouse) -> dict[str, int]:
    """Key checks, then the five dimensions, parents first. Orphan rows are
    loaded as they are and all reported in the table ``orphan_rows``."""
    check_keys(study)
    wh.replace(QA.foreign_key_check(study.geography, {}), "orphan_rows")
    orphans = wh.read("orphan_rows").count()
    if orphans:
        log.warning("%d dimension rows have no parent; see the table orphan_rows", orphans)
    counts = {}
    for name, df in dimension_tables(study).items():
        wh.replace(df, name)
        counts[name] = wh.read(name).count()
    return counts


def write_facts(
    study: Study, wh: Warehouse, lq: DataFrame, count: bool = True, whole: bool = False, years: list[int | None] | None = None
) -> dict[str, int]:
    """Write the six fact tables (partitioned by year) from one quotient table;
    years that it lacks stay, or go if they are in ``years`` or with ``whole``;
    with ``count`` the rows of each written table are read back."""
    cached = lq.is_cached
    if not cached:
        lq = lq.persist()  # six writes read one computation

    def write(grain):
        name = Q.FACT_TABLES[grain]
        wh.replace_years(Q.as_fact(lq, *grain), name, whole=whole, years=years)
        return wh.read(name).count() if count else -1

    counts = run_concurrently({Q.FACT_TABLES[g]: (lambda g=g: write(g)) for g in Q.GRAINS})
    if not cached:
        lq.unpersist()
    return counts


def serving_refresh(
    study: Study, wh: Warehouse, years: list[int | None] | None = None, count: bool = True
) -> dict[str, int]:
    """Rebuild the six serving tables from the stored facts and dimensions.

    With ``years`` only those year partitions are rebuilt; otherwise each
    table is replaced whole. Rows are sorted within each year by state and
    region so lookups skip row groups."""
    # Resolve the shared lookups once, before the concurrent writes.
    chains = {g: study.chain(g) for g in S.GEO_COLUMNS}
    labels = {s: study.sector_labels(s) for s in S.SECTOR_COLUMNS}

    def rebuild(grain, name):
        fact = wh.read(Q.FACT_TABLES[grain])
        if years is not None:
            fact = fact.where(in_years(years))
        view = S.label_fact(fact, chains[grain[0]], labels[grain[1]], *grain)
        region = S.GEO_COLUMNS[grain[0]][1]
        if years is None:
            # A full rebuild replaces the whole table, years gone included.
            view = view.repartition("ano").sortWithinPartitions("ano", "id_uf", region)
            label = S.GEO_COLUMNS[grain[0]][0]
            (
                view.write.mode("overwrite")
                .option("partitionOverwriteMode", "static")
                # Lookups by region name test a bloom filter before reading.
                .option(f"parquet.bloom.filter.enabled#{label}", "true")
                .partitionBy("ano")
                .parquet(wh.path(name))
            )
        else:
            wh.replace_years(view, name, sort_by=["id_uf", region], years=years)
        return wh.read(name).count() if count else -1

    return run_concurrently({name: (lambda g=g, n=name: rebuild(g, n)) for g, name in S.VIEW_TABLES.items()})


def gold_job(study: Study, wh: Warehouse) -> DataFrame:
    """Check and load the dimensions, report join loss, write the six facts
    and rebuild the six serving tables. Returns the written facts in the
    ``all_levels`` form."""
    dimension_load(study, wh)
    QA.warn_losses(QA.yearly_losses(study.judged_cells))
    write_facts(study, wh, study.quotient_table, count=False, whole=True)
    serving_refresh(study, wh, count=False)
    return read_all_levels(wh)


def read_all_levels(wh: Warehouse, years: list[int | None] | None = None) -> DataFrame:
    """The stored facts in the ``all_levels`` form."""
    out = None
    for (g, s), name in Q.FACT_TABLES.items():
        f = wh.read(name)
        if years is not None:
            f = f.where(in_years(years))
        part = f.select(
            F.lit(g).alias("nivel_geo"),
            F.lit(s).alias("nivel_setor"),
            F.col("ano").cast("int").alias("ano"),
            F.col(Q.REGION_LEVELS[g]).alias("id_regiao"),
            F.col(s).cast("int").alias("setor"),
            F.col(f"indice_{g}_nac").alias("indice_nac"),
            F.col(f"indice_{g}_est").alias("indice_est"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def full_rebuild(study: Study, wh: Warehouse) -> dict[str, int]:
    """Bronze, silver and gold in order, in one session; the first failing
    layer stops the run. Every table is replaced, so a rerun gives the same
    tables. Returns rows per table."""
    check_keys(study)
    counts = {"bronze": bronze_job(study, wh, whole=True), **silver_job(study, wh, whole=True)}
    gold_job(study, wh)
    counts.update({name: wh.read(name).count() for name in (*Q.FACT_TABLES.values(), *S.VIEW_TABLES.values())})
    Changes.since(study, wh, DELIVERY_LOG, whole=True, dimensions=True).save()
    return counts


# -- incremental refresh ----------------------------------------------------------
# What each layer was last built from.
BRONZE_LOG, SILVER_LOG, DELIVERY_LOG = "_bronze_deliveries", "_silver_deliveries", "_deliveries"
LOG_COLUMNS = ("file_name", "source_path", "delivered_at", "ano", "dimensoes")


def in_years(years: list[int | None]) -> Column:
    """Rows of the given years; None stands for rows without one."""
    known = F.coalesce(F.col("ano").isin([y for y in years if y is not None]), F.lit(False))
    return known | F.col("ano").isNull() if None in years else known


def dimension_mark(study: Study) -> str:
    """A short text that changes whenever a dimension does."""
    sums = [
        df.select(F.lit(name).alias("name"), F.xxhash64(*df.columns).cast("decimal(38,0)").alias("mark")).groupBy("name").agg(F.sum("mark").alias("mark"))
        for name, df in dimension_tables(study).items()
    ]
    return ",".join(str(r.mark) for r in reduce(DataFrame.unionByName, sums).orderBy("name").collect())


@dataclass
class Changes:
    """What differs between the deliveries that count now and those that a
    layer was last built from. All tables here have a row per delivery and
    year, so only they and the short list of years reach the driver."""

    wh: Warehouse
    log: str
    deliveries: DataFrame
    now: DataFrame
    rows: DataFrame
    years: list[int | None]

    @classmethod
    def since(
        cls, study: Study, wh: Warehouse, log: str, deliveries: DataFrame | None = None, whole: bool = False, dimensions: bool = False
    ) -> Changes:
        """Against the last run; against nothing with ``whole``. With
        ``dimensions`` their change affects every year."""
        deliveries = study.current if deliveries is None else deliveries
        mark, keys = F.lit(dimension_mark(study) if dimensions else ""), ["source_path", "delivered_at"]
        before = None if whole else wh.read_version(log)
        if before is None:
            now = study.delivery_years(deliveries).withColumn("dimensoes", mark)
            rows = now = now.select(*LOG_COLUMNS).persist()
        else:
            # Years are read from the rows of new deliveries only; the log has the others.
            new = deliveries.join(before.select(*keys).distinct(), keys, "left_anti")
            kept = before.drop("dimensoes").join(deliveries.select(*keys), keys, "left_semi")
            now = kept.unionByName(study.delivery_years(F.broadcast(new))).withColumn("dimensoes", mark).select(*LOG_COLUMNS).persist()
            before = before.select(*LOG_COLUMNS)
            rows = now.exceptAll(before).unionByName(before.exceptAll(now)).persist()
        years = sorted((r.ano for r in rows.select("ano").distinct().collect()), key=lambda y: (y is not None, y))
        return cls(wh, log, deliveries, now, rows, years)

    def touched(self) -> DataFrame:
        """The deliveries that have rows in the changed years."""
        own = self.now.where(in_years(self.years)).select("source_path", "delivered_at").distinct()
        return F.broadcast(self.deliveries.join(own, ["source_path", "delivered_at"], "left_semi"))

    def save(self) -> None:
        """Note that the layer is up to date; the last step of its job."""
        self.wh.save_version(self.now, self.log)
        self.now.unpersist()
        self.rows.unpersist()


def dimensions_changed(study: Study, wh: Warehouse) -> bool:
    """True when a stored dimension differs from the one built now. The
    dimensions are small, so the comparison is two bounded set differences per
    table."""
    for name, df in dimension_tables(study).items():
        if not wh.exists(name):
            return True
        stored = wh.read(name).select(*df.columns)
        if not df.exceptAll(stored).isEmpty() or not stored.exceptAll(df).isEmpty():
            return True
    return False


def stale_years(study: Study, wh: Warehouse, deliveries: DataFrame) -> list[int]:
    """Years the warehouse holds that no given delivery covers any more."""
    before = wh.read_version(DELIVERY_LOG)
    if before is None:
        return []
    now = study.delivery_years(deliveries).select("ano").distinct()
    return sorted(r["ano"] for r in before.select("ano").distinct().exceptAll(now).collect())


def refresh_years(study: Study, wh: Warehouse, deliveries: DataFrame | None = None) -> list[int | None]:
    """Bring the warehouse in line with ``deliveries`` (default: the current
    ones): new, corrected and withdrawn ones. Only the affected years of the
    establishments, rejected rows, facts and serving tables are written, and
    years that are no longer delivered lose their rows. The bronze table takes
    part if the warehouse has one.

    Each layer notes what it was built from as its last step and replaces whole
    partitions, so a run stopped at any point is simply redone by the next one.
    Returns the refreshed years."""
    check_keys(study)
    if wh.exists("bronze"):
        bronze_job(study, wh, deliveries)
    # A changed dimension concerns every year.
    new_dimensions = dimensions_changed(study, wh)
    write_rows(study, wh, deliveries, whole=new_dimensions)
    changes = Changes.since(study, wh, DELIVERY_LOG, deliveries, whole=False, dimensions=True)
    years = changes.years
    if new_dimensions:
        years = sorted({*years, *(r.ano for r in changes.now.select("ano").distinct().collect())}, key=lambda y: (y is not None, y))
    if not years:
        return []
    rows = wh.read("establishments").where(in_years(years))
    cells = study.sector_cells_of(rows.withColumn("ano", F.col("ano").cast("int"))).persist()
    write_facts(study, wh, study.quotients(Q.GRAINS, cells=cells), count=False, years=years)
    serving_refresh(study, wh, years, count=False)
    # Only now: a run stopped before this still finds the old dimensions, and
    # so rebuilds every year.
    if new_dimensions:
        for name, df in dimension_tables(study).items():
            wh.replace(df, name)
    changes.save()
    cells.unpersist()
    return years


def year_counts(wh: Warehouse) -> DataFrame:
    """Rows of every table per year: table_name, ano, n. A bronze row has the
    year of its file's name."""
    names = ["establishments", *Q.FACT_TABLES.values(), *S.VIEW_TABLES.values()]
    # Counted by partition first, so no column is read.
    files = wh.read("bronze").groupBy("file_name").agg(F.count(F.lit(1)).alias("n")).withColumn("ano", year_from_filename("file_name"))
    tables = {"bronze": files} | {name: wh.read(name).groupBy("ano").agg(F.count(F.lit(1)).alias("n")) for name in names}
    parts = [df.groupBy(F.col("ano").cast("int").alias("ano")).agg(F.sum("n").alias("n")).withColumn("table_name", F.lit(name)) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts).where("n > 0")


def withdraw_deliveries(study: Study, wh: Warehouse, withdrawn: Column) -> DataFrame:
    """Take back the deliveries for which ``withdrawn`` holds (a condition on
    the delivery manifest). A file falls back to its latest remaining delivery,
    or vanishes with its last one. Returns table_name, ano, linhas_antes and
    linhas_depois for every table and year."""
    before = year_counts(wh).withColumnRenamed("n", "antes").checkpoint()
    refresh_years(study, wh, D.superseded_deliveries(study.manifest.where(~withdrawn), earliest=False))
    both = before.unionByName(year_counts(wh).withColumnRenamed("n", "depois"), allowMissingColumns=True)
    return both.groupBy("table_name", "ano").agg(
        F.coalesce(F.sum("antes"), F.lit(0)).cast("long").alias("linhas_antes"), F.coalesce(F.sum("depois"), F.lit(0)).cast("long").alias("linhas_depois")
    )


def revise_industry(study: Study, wh: Warehouse, dictionary: DataFrame) -> DataFrame:
    """Replace the warehouse's industry dictionary and bring the facts and
    serving tables in line with it, from the stored establishments. Deliveries
    are read again only if classes have come or gone, as this changes which
    rows are rejected. A stopped run is simply repeated.

    Returns table_name, linhas_antes, linhas_depois, and how many rows are gone
    (linhas_removidas) and new (linhas_novas); a changed row counts as both."""
    revised = Study(study.spark, study.base_dir, study.repair_tag, study.raw)
    revised.industry = DIM.industry_dimension(dictionary).persist()
    check_keys(revised)
    names = ["dim_cnae", *Q.FACT_TABLES.values(), *S.VIEW_TABLES.values()]
    before = {name: wh.read(name).checkpoint() for name in names}
    old, new = before["dim_cnae"].select("classe"), revised.industry.select("classe")
    if not old.exceptAll(new).isEmpty() or not new.exceptAll(old).isEmpty():
        rejected = QA.rejected_rows(revised.annotated, revised.geography.municipio, revised.municipality_keys, revised.industry_keys)
        wh.replace_years(rejected, "rejected_rows", bounded=False, whole=True)
    rows = wh.read("establishments")
    cells = revised.sector_cells_of(rows.withColumn("ano", F.col("ano").cast("int"))).persist()
    write_facts(revised, wh, revised.quotients(Q.GRAINS, cells=cells), count=False, whole=True)
    serving_refresh(revised, wh, count=False)
    wh.replace(revised.industry, "dim_cnae")
    Changes.since(revised, wh, DELIVERY_LOG, whole=True, dimensions=True).save()
    changes = [row_changes(before[name], wh.read(name)).select(F.lit(name).alias("table_name"), "*") for name in names]
    cells.unpersist()
    revised.industry.unpersist()
    return reduce(DataFrame.unionByName, changes)


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: how many rows there were and are, are gone and are new. Repeated
    rows count each time, and null equals null."""
    both = before.withColumn("_side", F.lit(-1)).unionByName(after.withColumn("_side", F.lit(1)))
    rows = both.groupBy(*before.columns).agg(F.count_if(F.col("_side") < 0).alias("antes"), F.count_if(F.col("_side") > 0).alias("depois"))
    more = F.col("depois") - F.col("antes")
    sums = {"linhas_antes": F.col("antes"), "linhas_depois": F.col("depois"), "linhas_removidas": F.greatest(-more, F.lit(0)), "linhas_novas": F.greatest(more, F.lit(0))}
    return rows.agg(*(F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(name) for name, c in sums.items()))


# Equivalent DuckDB SQL: the bronze rows.
def _bronze_sql() -> str:
    from regiolq.operators.deliveries import DELIVERIES_CTE

    return (
        "WITH"
        + DELIVERIES_CTE
        + """
SELECT c.file_name, 'txt' AS layout, CAST(NULL AS VARCHAR) AS ano_text, t.municipio, t.cnae_classe AS classe,
       t.qtd_vinculos_ativos AS jobs_text
FROM estb_txt t JOIN current_deliveries c USING (source_path, delivered_at)
WHERE c.layout = 'txt' AND t.cnae_classe IS DISTINCT FROM '000-1'
UNION ALL
SELECT c.file_name, 'csv', t.ano, t.id_municipio, t.cnae_2, t.quantidade_vinculos_ativos
FROM estb_csv t JOIN current_deliveries c USING (source_path, delivered_at)
WHERE c.layout = 'csv'"""
    )


BRONZE_ROWS_SQL = _bronze_sql()
