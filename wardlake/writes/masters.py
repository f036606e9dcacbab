"""Resolve references to merged duplicate people to their master records."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.sources import Database

MERGED_PEOPLE_TABLE = "merged_people"
MERGED_PEOPLE_SCHEMA = "id_persona bigint, master_id bigint, matched_by string"


def resolve_master_ids(
    db: Database, df: DataFrame, columns: Iterable[str]
) -> DataFrame:
    """Replace merged person ids in ``columns`` with master ids; a no-op if no merge has occurred."""
    for column in columns if db.has(MERGED_PEOPLE_TABLE) else ():
        df = remap_person_ids(df, column, db.read(MERGED_PEOPLE_TABLE))
    return df


def remap_person_ids(df: DataFrame, column: str, duplicates: DataFrame) -> DataFrame:
    """Replace ids in ``column`` that match an ``id_persona`` in ``duplicates`` with its ``master_id``."""
    id_mapping = duplicates.selectExpr(
        f"id_persona AS {column}", "master_id AS moved_to"
    )
    remapped_df = df.join(id_mapping, column, "left").withColumn(
        column, F.coalesce("moved_to", column)
    )
    return remapped_df.select(*df.columns)
