"""Data quality checks, one per constraint type. Violations have ``table_name, rule, row_key``.

Parquet enforces no constraints, so these jobs report what a load or a database would reject.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.operators.frames import union_all
from wardlake.operators.joins import skew_aware_join
from wardlake.operators.key_sets import KeySet
from wardlake.quality import rules
from wardlake.schema import TABLES, Field, Table
from wardlake.session import run_concurrently
from wardlake.sources import Source, Tables, open_tables


def check_primary_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Null and repeated keys in all tables, with the number of rows that have each."""
    db = open_tables(spark, source)
    keys_df = union_all(
        db[name].selectExpr(*_row_identifier_exprs(table))
        for name, table in TABLES.items()
    )
    return (
        keys_df.groupBy("table_name", "row_key")
        .agg(F.expr("count(*) AS row_count"))
        .filter("row_key IS NULL OR row_count > 1")
        .withColumn("rule", F.expr("IF(row_key IS NULL, 'null_key', 'duplicate_key')"))
        .select("table_name", "rule", "row_key", "row_count")
    )


def check_unique_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Return all rows that violate a unique constraint (identity numbers and drug codes)."""
    db = open_tables(spark, source)
    return union_all(
        _unique_violations(db, table, field)
        for table in TABLES.values()
        for field in table.fields
        if field.unique
    )


def check_required_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Return nulls in required columns. ``rule`` holds the column name."""
    violations_df = _row_violations(open_tables(spark, source), rules.MISSING)
    return violations_df.select("table_name", "rule", "row_key").distinct()


def check_text_formats(spark: SparkSession, source: Source) -> DataFrame:
    """Return violations for text over its column's maximum length and malformed shift times."""
    violations_df = _row_violations(
        open_tables(spark, source), rules.TOO_LONG, rules.MALFORMED
    )
    return violations_df.select("table_name", "rule", "row_key", "fault").distinct()


def check_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return foreign keys with no matching row in their parent table. Nulls are ignored."""
    db = open_tables(spark, source)
    foreign_keys = [
        (table, field) for table in TABLES.values() for field in table.foreign_keys
    ]
    parent_names = sorted({field.parent for _, field in foreign_keys})
    parent_keys = dict(
        zip(
            parent_names,
            run_concurrently(spark, lambda name: KeySet(db.keys(name)), parent_names),
        )
    )
    return union_all(
        _foreign_key_violations(db, table, field, parent_keys[field.parent])
        for table, field in foreign_keys
    ).distinct()


def check_allowed_values(spark: SparkSession, source: Source) -> DataFrame:
    """Return people whose gender does not exactly match an allowed value. Nulls are ignored."""
    db = open_tables(spark, source)
    return union_all(
        _format_violations(
            db[table.name].filter(rule.broken), table, rule.column, rule.column
        )
        for table in TABLES.values()
        for rule in _rules_for_faults(table.fields, rules.NOT_ALLOWED)
    )


def check_date_ranges(spark: SparkSession, source: Source) -> DataFrame:
    """Return contact links, contracts and stays whose end date precedes their start date."""
    db = open_tables(spark, source)
    return union_all(
        _format_violations(
            db[table.name].filter(rule.broken),
            table,
            field.name,
            f"{field.not_before} AS start_date",
            f"{field.name} AS end_date",
        )
        for table in TABLES.values()
        for field in table.fields
        for rule in _rules_for_faults([field], rules.BEFORE_START)
    )


def _rules_for_faults(fields: list[Field], *faults: str) -> list[rules.Rule]:
    return [rule for rule in rules.row_rules(fields) if rule.fault in faults]


def _row_identifier_exprs(table: Table) -> tuple[str, str]:
    return f"'{table.name}' AS table_name", f"{table.key} AS row_key"


def _format_violations(
    df: DataFrame, table: Table, column: str, *detail_exprs: str
) -> DataFrame:
    table_name_expr, row_key_expr = _row_identifier_exprs(table)
    return df.selectExpr(
        table_name_expr, f"'{column}' AS rule", row_key_expr, *detail_exprs
    )


def _row_violations(db: Tables, *faults: str) -> DataFrame:
    """Validate each table's columns in a single scan, unpivoting only the invalid rows."""
    violation_dfs = []
    for table in TABLES.values():
        if table_rules := _rules_for_faults(table.fields, *faults):
            stack_args = ", ".join(
                f"'{r.column}', '{r.fault}', {r.broken}" for r in table_rules
            )
            unpivot_expr = (
                f"stack({len(table_rules)}, {stack_args}) AS (rule, fault, broken)"
            )
            invalid_df = db[table.name].filter(
                " OR ".join(rule.broken for rule in table_rules)
            )
            violation_dfs.append(
                invalid_df.selectExpr(*_row_identifier_exprs(table), unpivot_expr)
            )
    return union_all(violation_dfs).filter("broken")


def _unique_violations(db: Tables, table: Table, field: Field) -> DataFrame:
    df = db[table.name]
    duplicate_values_df = df.groupBy(field.name).count().filter("count > 1")
    duplicate_rows_df = skew_aware_join(
        df, duplicate_values_df, [field.name], "left_semi"
    )
    return _format_violations(
        duplicate_rows_df, table, field.name, f"{field.name} AS shared_value"
    )


def _foreign_key_violations(
    db: Tables, table: Table, field: Field, parent_keys: KeySet
) -> DataFrame:
    child_df = db[table.name].filter(f"{field.name} IS NOT NULL")
    orphans_df = parent_keys.outside(child_df, field.name)
    return _format_violations(
        orphans_df, table, field.name, f"{field.name} AS missing_id"
    )
