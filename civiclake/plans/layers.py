"""The layered lakehouse built from one folder of input tables.

`Lake` derives bronze, silver and gold from `event_lines` lazily and materialises
each layer once per session, so that many queries over the same inputs share the
parse, deduplication and aggregation work, as tables in a lakehouse would. A layer is
known by its parameters and by the names, sizes and times of the input files, so new
files are never answered with old results.
"""

from __future__ import annotations

import datetime as dt
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake import storage
from civiclake.operators import bronze as B
from civiclake.operators import geo as GEO
from civiclake.operators import gold as G
from civiclake.operators import serving as SV
from civiclake.operators import silver as S
from civiclake.sources import read_table

DEFAULT_RUN_ID = "run-0001"
# Instants are time-zone aware so that literals mean the same moment on any machine.
DEFAULT_INGESTED_AT = dt.datetime(2026, 3, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
DEFAULT_AS_OF = dt.datetime(2026, 3, 1, 0, 0, 0, tzinfo=dt.timezone.utc)

_LOCK = threading.Lock()
_LAKES: dict[tuple, "Lake"] = {}


class Lake:
    """Lazily built, materialised layers over the input tables in `base`.

    With `landed_until`, event lines that landed after that day are left out.
    """

    def __init__(self, spark: SparkSession, base: str, run_id: str = DEFAULT_RUN_ID, version: str = "",
                 landed_until: dt.date | None = None):
        self.spark = spark
        self.base = base
        self.run_id = run_id
        self.landed_until = landed_until
        self._tables: dict[str, DataFrame] = {}
        self._key = storage.token(spark.sparkContext.applicationId, base, run_id, version, str(landed_until))
        spark.conf.set("spark.sql.session.timeZone", "UTC")  # reporting days are UTC days

    @classmethod
    def of(cls, spark: SparkSession, base: str, run_id: str = DEFAULT_RUN_ID, landed_until: dt.date | None = None) -> "Lake":
        version = storage.files_version(spark, base)
        key = (spark.sparkContext.applicationId, base, run_id, version, landed_until)
        with _LOCK:
            lake = _LAKES.get(key)
            if lake is None or lake.spark is not spark:
                lake = _LAKES[key] = cls(spark, base, run_id, version, landed_until)
            return lake

    def table(self, name: str) -> DataFrame:
        table = read_table(self.spark, self.base, name)
        if name == "event_lines" and self.landed_until is not None:
            table = table.filter(F.col("load_day") <= F.lit(self.landed_until))
        return table

    def folder(self, name: str, *parameters) -> str:
        """Where a layer is stored."""
        if parameters:
            name = f"{name}-{storage.token(*map(str, parameters))}"
        return storage.scratch_folder(self.spark, "layers", self._key, name)

    def _layer(self, name: str, build, *parameters, partition_by: tuple[str, ...] = ()) -> DataFrame:
        folder = self.folder(name, *parameters)
        if folder not in self._tables:
            self._tables[folder] = storage.materialize(build(), folder, *partition_by)
        return self._tables[folder]

    def _chosen(self, name: str, choose) -> DataFrame:
        """The rows that `choose(store)` picks from a stored layer, read from there; only those of repeated keys are stored anew."""
        folder = self.folder(name)
        if folder not in self._tables:
            self._tables[folder] = choose(lambda part, df: self._layer(f"{name}_{part}", lambda: df))
        return self._tables[folder]

    # bronze
    def parsed(self) -> DataFrame:
        """Every non-blank line with its landing position, parsed fields and reject reason."""
        return self._layer("parsed", lambda: B.parse_lines(self.table("event_lines")))

    def bronze_positioned(self) -> DataFrame:
        """Valid events, repeats kept, with landing position."""
        return B.valid_events(self.parsed())

    def bronze(self) -> DataFrame:
        return B.stamp_batch(self.bronze_positioned(), self.run_id, DEFAULT_INGESTED_AT).drop(
            "load_day", "file_name", "line_no"
        )

    def rejects(self) -> DataFrame:
        return B.rejected_lines(self.parsed())

    def events(self) -> DataFrame:
        """Deduplicated events (one per event_id) with the chosen line's landing position."""
        return self._chosen("events", lambda store: B.dedup_events(self.bronze_positioned(), store))

    # silver
    def creations(self) -> DataFrame:
        return self._chosen("creations", lambda store: S.latest_creations(self.events(), store=store))

    def tickets(self) -> DataFrame:
        return self._layer(
            "tickets", lambda: S.tickets_from_creations(self.creations(), S.latest_status(self.events()), self.run_id)
        )

    def messages(self) -> DataFrame:
        return self._layer("messages", lambda: S.silver_messages(self.events(), self.run_id))

    def status_events(self) -> DataFrame:
        return self._layer("status_events", lambda: S.silver_status_events(self.events(), self.run_id))

    def preclassification(self) -> DataFrame:
        return self._layer(
            "preclassification", lambda: S.preclassification_from_creations(self.creations(), F.lit(self.run_id))
        )

    def attachments(self) -> DataFrame:
        return self._layer("attachments", lambda: S.silver_attachments(self.events()))

    # gold
    def volume_daily(self) -> DataFrame:
        return self._layer("kpi_volume_daily", lambda: G.kpi_volume_daily(self.tickets(), self.run_id))

    def volume_geo_daily(self) -> DataFrame:
        return self._layer("kpi_volume_geo_daily", lambda: G.kpi_volume_geo_daily(self.tickets()))

    def backlog_daily(self) -> DataFrame:
        return self._layer("kpi_backlog_daily", lambda: G.kpi_backlog_daily(self.tickets()))

    def backlog_geo_daily(self) -> DataFrame:
        return self._layer("kpi_backlog_geo_daily", lambda: G.kpi_backlog_geo_daily(self.tickets()))

    def sla_daily(self) -> DataFrame:
        return self._layer("kpi_sla_daily", lambda: G.kpi_sla_daily(self.tickets()))

    def sla_geo_daily(self) -> DataFrame:
        return self._layer("kpi_sla_geo_daily", lambda: G.kpi_sla_geo_daily(self.tickets()))

    def volume_dept_daily(self) -> DataFrame:
        return self._layer("kpi_volume_dept_daily", lambda: G.kpi_volume_dept_daily(self.volume_geo_daily()))

    def volume_national_daily(self) -> DataFrame:
        return self._layer("kpi_volume_national_daily", lambda: G.kpi_volume_national_daily(self.volume_geo_daily()))

    def gold(self) -> dict[str, DataFrame]:
        return {
            "kpi_volume_daily": self.volume_daily(),
            "kpi_volume_geo_daily": self.volume_geo_daily(),
            "kpi_backlog_daily": self.backlog_daily(),
            "kpi_backlog_geo_daily": self.backlog_geo_daily(),
            "kpi_sla_daily": self.sla_daily(),
            "kpi_sla_geo_daily": self.sla_geo_daily(),
            "kpi_volume_dept_daily": self.volume_dept_daily(),
            "kpi_volume_national_daily": self.volume_national_daily(),
        }

    # serving and dimensions
    def geo_daily(self) -> DataFrame:
        return self._layer(
            "geo_daily_view",
            lambda: SV.geo_daily_view(self.volume_geo_daily(), self.backlog_geo_daily(), self.sla_geo_daily()),
        )

    def dim_geo(self) -> DataFrame:
        return self._layer("dim_geo", lambda: GEO.build_dim_geo(self.table("municipalities")))

    def enriched_tickets(self) -> DataFrame:
        return self._layer("tickets_geo", lambda: GEO.enrich_tickets_geo(self.tickets(), self.dim_geo()))
