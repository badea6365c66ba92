"""Run pipeline stages with durable checkpoints, so runs can resume and dropped data can be traced.

Each stage attempt writes its own table, followed by a ``<stage>.json`` manifest that points to it.
Tables are never overwritten or deleted; any table not referenced by a manifest is safe to remove.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, octet_length, xxhash64

from tallyhouse.llm.documents import read_table, text_or_empty
from tallyhouse.sources.filesystem import read_metadata, write_metadata

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_INPUT_TABLES = ("documents", "labels", "benchmark")


@dataclass(frozen=True)
class StageManifest:
    """Metadata for a completed ``stage``: its input (``made_from``), output ``path`` and size."""

    stage: str
    made_from: str
    path: str
    rows: int
    text_bytes: int


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str,
) -> Iterator[StageManifest]:
    """Apply the named stages in order to the documents in ``data_dir`` and yield their manifests.

    A stage is skipped if ``output_dir`` has its manifest for the same input. Changing an input file
    therefore reruns all stages, and deleting a manifest reruns that stage and those downstream.
    Changes to a stage's code are not detected; use a new output directory for those.
    """
    docs = read_table(spark, data_dir, "documents")
    input_id = _input_fingerprint(spark, data_dir)
    for name, stage in stages:
        manifest_path = f"{output_dir}/{name}.json"
        existing = read_metadata(spark, manifest_path)
        if existing and existing["made_from"] == input_id:
            manifest = StageManifest(**existing)
        else:
            path = f"{output_dir}/{name}-{uuid4().hex}"
            stage(spark, docs, data_dir).write.parquet(path)
            manifest = StageManifest(
                name, input_id, path, *_count_rows_and_bytes(spark.read.parquet(path))
            )
            write_metadata(spark, manifest_path, asdict(manifest))
        docs = spark.read.parquet(manifest.path)
        input_id = manifest.path
        yield manifest


def _input_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Hash the input files' paths, sizes and modification times without reading any text."""
    metadata_cols = (
        f"_metadata.file_{name}" for name in ("path", "size", "modification_time")
    )
    file_hash = xxhash64(*metadata_cols).alias("file")
    tables = (
        read_table(spark, data_dir, name).select(file_hash) for name in _INPUT_TABLES
    )
    (digest,) = (
        reduce(DataFrame.union, tables).distinct().agg(F.hex(bit_xor("file"))).first()
    )
    return f"input {digest or 'without rows'}"


def _count_rows_and_bytes(docs: DataFrame) -> tuple[int, int]:
    row_count, text_bytes = docs.agg(
        count("*"), F.sum(octet_length(text_or_empty()))
    ).first()
    return row_count, text_bytes or 0
