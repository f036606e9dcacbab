"""Generate sequential surrogate keys in call order, with no shared counter or single-task sort."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.operators.frames import union_all
from wardlake.operators.joins import skew_aware_join
from wardlake.operators.key_sets import MAX_BROADCAST_WORDS, packed, bitmap_word_sql
from wardlake.operators.ordered import running_sum_before, with_running
from wardlake.operators.scratch import COMPACT_CODEC, materialize
from wardlake.schema import TABLES
from wardlake.sources import Database, Extract, Tables
from wardlake.writes.requests import WRITE_TARGETS, WriteTarget


def assign_surrogate_keys(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return the id each insert request would get if all were accepted, without writing anything."""
    extract = Extract(spark, extract_dir)
    targets = [target for target in WRITE_TARGETS if target.inserts]
    operations = [operation for target in targets for operation in target.operations]
    insert_requests = extract.requests().filter(F.col("operacion").isin(operations))
    numbered_df = with_new_ids(
        extract, insert_requests.select("seq", "operacion").distinct(), targets
    )
    return numbered_df.select("seq", "table_name", "new_id")


def with_new_ids(
    db: Tables,
    requests: DataFrame,
    targets: Sequence[WriteTarget],
    condition: str = "true",
) -> DataFrame:
    """Add each request's ``table_name``, and a ``new_id`` for inserts matching ``condition``.

    A table's new ids continue from its max key without gaps and increase with ``seq``, regardless
    of how the requests are partitioned.
    """
    table_name = F.coalesce(
        *(F.when(target.is_addressed, target.table) for target in targets)
    )
    requests = requests.withColumn("table_name", table_name)
    tables = [target.table for target in targets if target.inserts]
    if not tables:
        return requests.withColumn("new_id", F.lit(None).cast("bigint"))

    max_key_cases = " ".join(
        f"WHEN '{t}' THEN {key}" for t, key in get_max_keys(db, tables).items()
    )
    preceding_count = running_sum_before(F.expr(f"IF({condition}, 1, 0)"))
    numbered_df = with_running(
        requests, ["table_name"], ["seq"], earlier=preceding_count
    )
    new_id = f"IF({condition}, earlier + 1 + CASE table_name {max_key_cases} END, NULL)"
    return numbered_df.withColumn("new_id", F.expr(new_id)).drop("earlier")


def with_sequential_ids(
    df: DataFrame, max_key: int, order: str, condition: str
) -> tuple[DataFrame, int]:
    """Give rows matching ``condition`` a ``new_id`` after ``max_key``; also return the new max key."""
    numbered_df = with_running(
        df, [], [order], earlier=running_sum_before(F.expr(f"IF({condition}, 1, 0)"))
    )
    new_id = F.expr(f"IF({condition}, earlier + 1 + {max_key}, NULL)")
    assigned_count = numbered_df.filter(condition).count()
    return (
        numbered_df.withColumn("new_id", new_id).drop("earlier"),
        max_key + assigned_count,
    )


def with_ids_by_key_rank(
    df: DataFrame, max_key: int, key: str, condition: str
) -> tuple[DataFrame, int]:
    """Like ``with_sequential_ids``, but ordered by a unique integer ``key``.

    Only a bitmap of the keys is sorted. A row's offset is the number of set bits before its own.
    """
    df = materialize(df, COMPACT_CODEC)
    keys_per_word = F.bit_count("bits")
    bitmap_df = with_running(
        packed(df.filter(condition), key),
        [],
        ["word"],
        earlier=running_sum_before(keys_per_word),
    )
    word_count, assigned_count = bitmap_df.agg(
        F.count("*"), F.sum(keys_per_word)
    ).first()
    if word_count <= MAX_BROADCAST_WORDS:
        bitmap_df = F.broadcast(bitmap_df)
    rank_in_word = f"bit_count(shiftleft(bits, int(63 - ({key} & 63))))"
    new_id = F.expr(f"IF({condition}, earlier + {rank_in_word} + {max_key}, NULL)")
    numbered_df = skew_aware_join(
        df, bitmap_df, {bitmap_word_sql(key): "word"}
    ).withColumn("new_id", new_id)
    return numbered_df.drop("bits", "earlier"), max_key + (assigned_count or 0)


def get_max_keys(db: Tables, tables: Collection[str]) -> dict[str, int]:
    """Return the highest key each table has ever held, or 0 if none.

    A database records this high-water mark in its metadata on every insert, so keys of deleted and
    quarantined rows are never reused. Only tables without that metadata are scanned.
    """
    metadata = db.notes if isinstance(db, Database) else {}
    max_keys = {
        table: metadata[_max_key_metadata_name(table)]
        for table in tables
        if _max_key_metadata_name(table) in metadata
    }
    max_key_dfs = [
        db[table].selectExpr(
            f"'{table}' AS name", f"nvl(max({TABLES[table].key}), 0) AS key"
        )
        for table in tables
        if table not in max_keys
    ]
    return max_keys | dict(union_all(max_key_dfs).collect() if max_key_dfs else {})


def build_max_key_metadata(max_keys: Mapping[str, int]) -> dict[str, int]:
    """Build the metadata to publish with rows that advance their tables' max keys."""
    return {_max_key_metadata_name(table): key for table, key in max_keys.items()}


def build_updated_max_key_metadata(
    db: Database, incoming_max_keys: Mapping[str, int]
) -> dict[str, int]:
    """Build the metadata to publish with caller-supplied keys, given their maximum per table."""
    current_max_keys = get_max_keys(db, incoming_max_keys)
    return build_max_key_metadata(
        {
            table: max(key, current_max_keys[table])
            for table, key in incoming_max_keys.items()
        }
    )


def _max_key_metadata_name(table: str) -> str:
    return f"highest_key.{table}"
