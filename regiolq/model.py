"""One data folder, with every derived table of the study as a lazy property.

``Study(spark, base_dir)`` reads the delivered tables of ``base_dir`` and
derives, on demand and at most once each, the delivery manifest, the current
conformed rows, the dimensions, the enriched rows and cells and the facts.
Small derived tables (manifest, dimensions) are persisted and size-checked
before they are broadcast; large ones stay lazy so Catalyst plans them whole.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regiolq.operators import conform as C
from regiolq.operators import deliveries as D
from regiolq.operators import dimensions as DIM
from regiolq.operators import enrich as E
from regiolq.operators import quotient as Q
from regiolq.operators import serving as S
from regiolq.sizing import bounded_broadcast
from regiolq.sources import tables as T
from regiolq.sources.tables import Tables

# Most rows a dimension may hold and still be broadcast.
MAX_DIMENSION_ROWS = 2_000_000

# Most rows the quotient benchmark (years x states x sectors) may hold and
# still be broadcast.
MAX_BENCHMARK_ROWS = 5_000_000

Reshape = Callable[[DataFrame], DataFrame]

_STUDIES: dict[tuple[int, str], "Study"] = {}


def delivered_files(spark: SparkSession, base_dir: str) -> list[tuple[str, int, int]]:
    """Name, length and time of change of every file in the folder."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(base_dir)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(folder, True)
    found = []
    while files.hasNext():
        f = files.next()
        found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return sorted(found)


class Study:
    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        repair_tag: str = C.FLOAT_SUFFIX_TAG,
        raw: dict[str, DataFrame] | None = None,
    ):
        """``raw`` replaces the delivered establishment tables, e.g. with the
        layouts read from raw text files by
        ``regiolq.sources.text_files.read_delivery_files``; the dimensions
        still come from ``base_dir``."""
        self.spark = spark
        self.base_dir = base_dir
        self.repair_tag = repair_tag
        self.raw = raw
        self.files = delivered_files(spark, base_dir)
        self.tables = Tables(spark, base_dir, str(zlib.crc32(repr(self.files).encode())))
        self._chains: dict[str, DataFrame] = {}
        self._benchmarks: dict[tuple[int, str], DataFrame] = {}
        self._labels: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, spark: SparkSession, base_dir: str) -> "Study":
        """The session's shared study of ``base_dir``: its small derived tables
        (manifest, dimensions) are built, checked and cached once per session.
        When a delivered file is new or has changed, a new study replaces it."""
        key = (id(spark), base_dir)
        st = _STUDIES.get(key)
        if st is None or st.spark is not spark or st.files != delivered_files(spark, base_dir):
            if st is not None and st.spark is spark:
                st.release()
            st = _STUDIES[key] = cls(spark, base_dir)
        return st

    def release(self) -> None:
        """Drop every cached table of this study (for long-lived sessions)."""
        for name in ("manifest", "industry", "delivered_years", "cells", "judged_cells", "quotient_table"):
            df = self.__dict__.pop(name, None)
            if df is not None:
                df.unpersist()
        for cache in (self._chains, self._labels, self._benchmarks):
            for df in cache.values():
                df.unpersist()
            cache.clear()
        _STUDIES.pop((id(self.spark), self.base_dir), None)

    # -- deliveries -------------------------------------------------------
    def raw_layouts(self) -> dict[str, DataFrame]:
        """The delivered tables by the layout that their columns show."""
        if self.raw is not None:
            return self.raw
        found: dict[str, DataFrame] = {}
        for table in (self.tables.estb_txt, self.tables.estb_csv):
            layout = C.detect_layout(table.columns)
            found[layout] = found[layout].unionByName(table, allowMissingColumns=True) if layout in found else table
        return found

    @cached_property
    def manifest(self) -> DataFrame:
        """One row per delivery; persisted (it is as small as the number of
        delivered files) so every job of the session scans the raw
        (source_path, delivered_at) columns once."""
        return D.delivery_manifest(self.raw_layouts()).persist()

    @cached_property
    def current(self) -> DataFrame:
        """The deliveries that count (latest per base name), broadcast-ready."""
        return D.current_deliveries(self.manifest)

    def current_rows(self, layout: str, deliveries: DataFrame | None = None) -> DataFrame:
        d = self.current if deliveries is None else deliveries
        return D.rows_of(self.raw_layouts()[layout], d, layout)

    def conformed_with_file(self, deliveries: DataFrame | None = None) -> DataFrame:
        """file_name, ano, id_municipio, classe, empregos of counted rows."""
        return self._all_layouts(C.conform_txt, lambda rows: C.conform_csv(rows, self.repair_tag), deliveries)

    def conformed_by_delivery(self, deliveries: DataFrame) -> DataFrame:
        """The same with the delivery (source_path, delivered_at) of each row."""
        keep = ("source_path", "delivered_at")
        return self._all_layouts(lambda rows: C.conform_txt(rows, keep), lambda rows: C.conform_csv(rows, self.repair_tag, keep), deliveries)

    def _all_layouts(self, txt: Reshape, csv: Reshape, deliveries: DataFrame | None = None) -> DataFrame:
        """Counted rows of every layout, each brought to one form."""
        parts = [(txt if layout == "txt" else csv)(self.current_rows(layout, deliveries)) for layout in self.raw_layouts()]
        return reduce(DataFrame.unionByName, parts)

    @cached_property
    def delivered_years(self) -> DataFrame:
        """source_path, delivered_at, layout and ano of every delivery and each
        year that its rows belong to. A row of the comma layout names its own
        year, whatever the file is called; only these rows are read. Persisted:
        it is hardly larger than the manifest, and every layer asks for it."""
        keys = ["source_path", "delivered_at", "layout"]
        years = self.manifest.where("layout = 'txt'").select(*keys, "ano")
        if "csv" in self.raw_layouts():
            named = self.raw_layouts()["csv"].select("source_path", "delivered_at", F.lit("csv").alias("layout"), T.CSV_ANO).distinct()
            years = years.unionByName(named.select(*keys, F.trim(T.CSV_ANO).try_cast("int").alias("ano")).distinct())
        return years.persist()

    def delivery_years(self, deliveries: DataFrame | None = None) -> DataFrame:
        """The years of the given deliveries: file_name, source_path,
        delivered_at, ano."""
        d = self.current if deliveries is None else deliveries
        return d.join(self.delivered_years, ["source_path", "delivered_at", "layout"]).select("file_name", "source_path", "delivered_at", "ano")

    @cached_property
    def conformed(self) -> DataFrame:
        return self.conformed_with_file()

    def annotated_rows(self, deliveries: DataFrame | None = None) -> DataFrame:
        """Counted raw rows of both layouts, sentinel rows included, with
        conformed codes and raw texts."""
        return self._all_layouts(C.annotate_txt, lambda rows: C.annotate_csv(rows, self.repair_tag), deliveries)

    @cached_property
    def annotated(self) -> DataFrame:
        return self.annotated_rows()

    # -- dimensions -------------------------------------------------------
    @cached_property
    def geography(self) -> DIM.Geography:
        t = self.tables
        return DIM.geography_dimensions(t.geo_uf, t.geo_mesorregiao, t.geo_microrregiao, t.geo_municipio)

    @cached_property
    def industry(self) -> DataFrame:
        return DIM.industry_dimension(self.tables.cnae_dictionary).persist()

    def chain(self, level: str) -> DataFrame:
        """Region chain of ``level``, persisted and broadcast after a size check."""
        if level not in self._chains:
            c = DIM.region_chain(self.geography, level).persist()
            self._chains[level] = bounded_broadcast(c, MAX_DIMENSION_ROWS, f"{level} chain")
        return self._chains[level]

    def sector_labels(self, sector_level: str) -> DataFrame:
        """Distinct label rows of a sector level, persisted and broadcast."""
        if sector_level not in self._labels:
            lab = S.sector_labels(self.industry, sector_level).persist()
            self._labels[sector_level] = bounded_broadcast(lab, MAX_DIMENSION_ROWS, "sector labels")
        return self._labels[sector_level]

    @cached_property
    def municipality_keys(self) -> DataFrame:
        return self.chain("muni").select("id_municipio", "id_microrregiao", "id_mesorregiao", "id_uf")

    @cached_property
    def industry_keys(self) -> DataFrame:
        ind = bounded_broadcast(self.industry, MAX_DIMENSION_ROWS, "industry dimension")
        return ind.select("classe", "divisao", "secao")

    # -- enriched rows and cells -------------------------------------------
    @cached_property
    def enriched(self) -> DataFrame:
        return E.snowflake_enrich(self.conformed, self.municipality_keys, self.industry_keys)

    def cells_of(self, conformed: DataFrame, weight: str | None = None) -> DataFrame:
        return E.enriched_cells(conformed, self.municipality_keys, self.industry_keys, weight)

    @cached_property
    def cells(self) -> DataFrame:
        """Rows ``n`` and active jobs ``w`` per (year, municipality, class)
        with the hierarchy; persisted because every fact and rollup reads
        them, so the raw rows are scanned once per session."""
        return self.cells_of(self.conformed, weight="empregos").persist()

    def sector_cells_of(self, conformed: DataFrame) -> DataFrame:
        return E.sector_cells(conformed, self.municipality_keys, self.industry_keys)

    @cached_property
    def judged_cells(self) -> DataFrame:
        """Rows per (year, municipality, division), those that miss a dimension
        included; persisted, as the quotients and the loss audit read them."""
        return E.judged_cells(self.conformed, self.municipality_keys, self.industry_keys).persist()

    def checked_benchmark(self, cells: DataFrame, measure: str = "n") -> DataFrame:
        """The quotient benchmark of ``cells``, persisted, size-checked and
        broadcast (at most years x states x sectors rows)."""
        key = (id(cells), measure)
        if key not in self._benchmarks:
            b = Q.benchmark(cells, list(Q.SECTOR_LEVELS), measure).persist()
            self._benchmarks[key] = bounded_broadcast(b, MAX_BENCHMARK_ROWS, "quotient benchmark")
        return self._benchmarks[key]

    # -- facts ------------------------------------------------------------
    def quotients(self, grains: list[tuple[str, str]], cells: DataFrame | None = None, measure: str = "n"):
        """Quotients of ``grains`` over ``cells`` (default: all current rows)
        with a size-checked, broadcast benchmark."""
        if cells is None:
            return Q.quotients(self.cells, grains, measure, self.checked_benchmark(self.cells, measure))
        if cells is self.cells:
            return Q.quotients(cells, grains, measure, self.checked_benchmark(cells, measure))
        bench = Q.benchmark(cells, list(Q.SECTOR_LEVELS), measure).persist()
        return Q.quotients(cells, grains, measure, bounded_broadcast(bench, MAX_BENCHMARK_ROWS, "benchmark"))

    @cached_property
    def quotient_table(self) -> DataFrame:
        """The six grains with their sums, persisted: computing all six in one
        pass costs little more than one grain, and every fact, view and report
        of the session reads them."""
        if "cells" in self.__dict__:
            return self.quotients(Q.GRAINS).persist()
        return self.quotients(Q.GRAINS, self.judged_cells.where("completa")).persist()

    def fact(self, geo_level: str, sector_level: str) -> DataFrame:
        return Q.as_fact(self.quotient_table, geo_level, sector_level)

    @property
    def all_levels(self) -> DataFrame:
        return self.quotient_table.select(*Q.GRAIN_KEYS, "indice_nac", "indice_est")

    def facts(self) -> dict[tuple[str, str], DataFrame]:
        return {grain: self.fact(*grain) for grain in Q.GRAINS}

    def view(self, geo_level: str, sector_level: str, fact: DataFrame | None = None) -> DataFrame:
        """The serving table of a grain (of ``fact`` when given)."""
        f = self.fact(geo_level, sector_level) if fact is None else fact
        return S.label_fact(f, self.chain(geo_level), self.sector_labels(sector_level), geo_level, sector_level)

