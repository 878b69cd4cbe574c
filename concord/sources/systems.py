"""One logical table held by several named systems.

A *system* is one database (or extract) holding its own copy of a table.  The
copies are combined into one frame with a ``system`` column, so a comparison
of N systems is one scan and one aggregation instead of N separate reads.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concord.sources.tables import read_table

# The four source databases the checks know by name.
KNOWN_SYSTEMS = ("postgres", "oracle", "teradata", "snowflake")


def check_system_names(systems: Iterable[str], known: Iterable[str] = KNOWN_SYSTEMS) -> list[str]:
    """Validate names exactly and case-sensitively; unknown names fail."""
    known = tuple(known)
    names = list(systems)
    for name in names:
        if name not in known:
            raise ValueError(f"Unsupported database type: {name}")
    return names


def select_systems(df: DataFrame, systems: Iterable[str], column: str = "system",
                   known: Iterable[str] = KNOWN_SYSTEMS) -> DataFrame:
    """Rows of the listed systems from a frame that already carries a system tag."""
    names = check_system_names(systems, known)
    return df.filter(F.col(column).isin(names))


def tag_systems(frames: Mapping[str, DataFrame], column: str = "system") -> DataFrame:
    """Union separately read copies, tagging each row with its system name."""
    tagged = [df.withColumn(column, F.lit(name)) for name, df in frames.items()]
    if not tagged:
        raise ValueError("no systems given")
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df)
    return out


CUSTOMER_COLUMNS = ("system", "customer_id", "created_date", "extracted_at", "status")


def multi_system_scan(spark: SparkSession, tables_dir: str,
                      systems: Iterable[str] = KNOWN_SYSTEMS) -> DataFrame:
    """Every customer row of every listed system, tagged with that system.

    The extracts table holds all copies; each listed name selects its copy.
    Repeated rows are kept.  A name outside the known systems fails the read.
    """
    names = check_system_names(systems)
    df = read_table(spark, tables_dir, "customer_extracts")
    return df.filter(F.col("system").isin(names)).select(*CUSTOMER_COLUMNS)
