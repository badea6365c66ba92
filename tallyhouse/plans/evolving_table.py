"""Load CSV files with schema evolution, adding a typed column for every extra input column.

Header names can contain any character, so extra columns use numbered aliases during processing
and get their own names back only on write.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, expr, lit
from pyspark.sql.types import StructType

from tallyhouse.functions.csv_text import infer_common_type, infer_type_index
from tallyhouse.functions.money import as_decimals
from tallyhouse.operators.cleaning import clean_sales
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.csv_load import LOADED_SALES_DDL
from tallyhouse.plans.report_run import REJECTED_FILES, report_folder
from tallyhouse.reports.records import RANK_NAMES, top_items_per_year
from tallyhouse.sources.csv_export import export_report
from tallyhouse.sources.csv_files import CsvFiles
from tallyhouse.sources.filesystem import check_replaceable


@dataclass(frozen=True)
class ExtraColumn:
    """An extra column's header ``name``, ``working`` alias, ``stored`` name and inferred type."""

    name: str
    working: str
    stored: str
    type_name: str


def load_with_extra_columns(csv: CsvFiles, folder: str) -> DataFrame:
    """Overwrite the ``sales`` table in ``folder`` with the clean records and all extra columns.

    Each extra column gets the narrowest type that fits its values across all accepted files, and
    is null for files that lack it. A name collision is resolved with an ``EXTRA_`` prefix. Also
    exports each year's top records with their extra columns, and the list of rejected files.

    Returns the stored records with ``is_top_record`` and the extra columns serialized into a
    single ``extras`` string.
    """
    export_report(csv.rejected(), f"{folder}/{REJECTED_FILES}", single_file=False)
    base_cols = StructType.fromDDL(LOADED_SALES_DDL).names
    extras = list(_infer_extra_columns(csv, taken=[*base_cols, *RANK_NAMES.values()]))
    aliases = [extra.working for extra in extras]
    stored_names = [extra.stored for extra in extras]

    records = csv.records(extras={extra.working: extra.name for extra in extras})
    typed_extras = (col(extra.working).cast(extra.type_name) for extra in extras)
    output_df = (
        as_decimals(clean_sales(records))
        .select(*base_cols, *typed_extras)
        .toDF(*base_cols, *stored_names)
    )
    sales = _overwrite_and_read(output_df, f"{folder}/sales").toDF(*base_cols, *aliases)

    top_records = as_decimals(top_items_per_year(clean_sales(sales)))
    report_cols = [*base_cols[1:], *RANK_NAMES.values()]
    report_df = top_records.select(*report_cols, *aliases).toDF(
        *report_cols, *stored_names
    )
    export_report(report_df, report_folder(folder, "top_items_per_year"))

    thresholds = top_records.groupBy("year").agg(
        F.min("total_sales").alias("least_top_sales")
    )
    serialized_extras = (
        concat(
            lit(f"{extra.name}:{extra.type_name}="), col(extra.working).cast("string")
        )
        for extra in extras
    )
    return lookup_join(sales, thresholds, ["year"]).select(
        *base_cols,
        concat_ws(";", *serialized_extras).alias("extras"),
        expr("total_sales >= least_top_sales AS is_top_record"),
    )


def _infer_extra_columns(csv: CsvFiles, taken: Sequence[str]) -> Iterator[ExtraColumn]:
    """Yield the extra columns by name, inferring all types in one pass over the uncleaned files."""
    names_by_alias = {
        f"extra_{index}": name for index, name in enumerate(csv.extra_names())
    }
    if not names_by_alias:
        return
    type_index_cols = (
        infer_type_index(col(alias)).alias(alias) for alias in names_by_alias
    )
    type_indexes = csv.text_records(extras=names_by_alias).select(*type_index_cols)
    types = type_indexes.agg(
        *(infer_common_type(col(alias)) for alias in names_by_alias)
    ).first()
    used_names = set(taken)
    for (alias, name), type_name in zip(names_by_alias.items(), types):
        stored_name = name
        while stored_name.lower() in used_names:
            stored_name = f"EXTRA_{stored_name}"
        used_names.add(stored_name.lower())
        yield ExtraColumn(name, alias, stored_name, type_name)


def _overwrite_and_read(df: DataFrame, path: str) -> DataFrame:
    check_replaceable(df.sparkSession, path)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
