"""Readers of the invoice-triage tables.

Every reader takes the folder that holds the tables as an argument; nothing
here names a fixed location.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faktura.functions.labels import normalize_header

log = logging.getLogger(__name__)

# Largest catalog the job accepts on the driver (the shipped one has 17 rows).
MAX_CATALOG_ROWS = 10_000


def prepare_session(spark: SparkSession) -> None:
    """Session settings the jobs rely on: UTC time zone, adaptive execution.

    Timestamps in the sheets carry no zone and are read as UTC. Adaptive query
    execution re-plans joins at runtime: it broadcasts a side only when its
    measured size is below the threshold and splits skewed partitions (one
    company code or debtor may hold a large share of all lines).
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


# Partitions to deal scanned tables out to; unset, tables stay as their files are
# split. For small tables that lie in one file and so are read by one task.
SCAN_PARTITIONS = "spark.faktura.scanPartitions"


def spread(df: DataFrame) -> DataFrame:
    """Deal rows out to ``SCAN_PARTITIONS`` tasks if the session sets it."""
    target = df.sparkSession.conf.get(SCAN_PARTITIONS, None)
    return df.repartition(int(target)) if target else df


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spread(spark.read.parquet(table_path(base_dir, name)))


def normalize_headers(df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Rename columns to normalized identifiers (metadata only, no data pass)."""
    mapping = {c: normalize_header(c) for c in df.columns}
    return df.toDF(*[mapping[c] for c in df.columns]), mapping


def read_sheet(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """An invoice sheet with normalized headers; values stay as stored."""
    return normalize_headers(read_table(spark, base_dir, name))[0]


@dataclass(frozen=True)
class Catalog:
    """The action catalog: labels by class index and by business order."""

    labels: list[str]          # index = class_index (code-point order)
    positions: dict[str, int]  # label -> list_position

    def index_of(self, label: str) -> int:
        return self.labels.index(label)


_CATALOGS: dict[str, Catalog] = {}


def read_catalog(spark: SparkSession, base_dir: str) -> Catalog:
    """Load the small fixed action catalog to the driver (size checked).

    The catalog is fixed, so it is read once per folder and process.
    """
    path = table_path(base_dir, "action_catalog")
    if path not in _CATALOGS:
        _CATALOGS[path] = _load_catalog(spark, path)
    return _CATALOGS[path]


def _load_catalog(spark: SparkSession, path: str) -> Catalog:
    df = spark.read.parquet(path).select("class_index", "label", "list_position")
    rows = df.limit(MAX_CATALOG_ROWS + 1).collect()
    if len(rows) > MAX_CATALOG_ROWS:
        raise ValueError("action catalog is too large to be a lookup table")
    rows = sorted(rows, key=lambda r: r["class_index"])
    labels = [r["label"] for r in rows]
    if [r["class_index"] for r in rows] != list(range(len(rows))):
        raise ValueError("action catalog class_index must be 0..n-1")
    return Catalog(labels=labels, positions={r["label"]: r["list_position"] for r in rows})


def load_invoice_sheets(
    spark: SparkSession, base_dir: str, sources=("invoice_sheets", "invoice_batch")
) -> tuple[DataFrame, dict[str, dict[str, str]], list[str]]:
    """Stack several sheet tables by column name, tagging each row with its source.

    Returns the unioned frame, the header mapping per source and the list of
    sources that could not be read (they are reported and skipped).
    """
    frames, mappings, failed = [], {}, []
    for name in sources:
        try:
            raw = read_table(spark, base_dir, name)
            df, mapping = normalize_headers(raw)
        except Exception as exc:  # unreadable source: report and skip
            log.warning("skipping source %s: %s", name, exc)
            failed.append(name)
            continue
        mappings[name] = mapping
        frames.append(df.withColumn("source_file", F.lit(name)))
    if not frames:
        raise ValueError("no source could be read")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out, mappings, failed
