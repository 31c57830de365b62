"""Readers for manually maintained lookup files: skill aliases (CSV), the board registry (YAML) and profiles (JSON).

Each path may be a file, a directory or a glob pattern. Unknown fields, such as comments, are ignored.
"""

from collections.abc import Iterator

import pyarrow as pa
import yaml
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from rolewatch import schemas
from rolewatch.functions.json_text import is_json_array, is_json_object
from rolewatch.session import materialize

_ENTRY_FIELDS = ("board_id", "name", "ats", "slug")
_YAML_NULL = "tag:yaml.org,2002:null"


def read_skill_aliases(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV with an ``alias,canonical`` header, preserving whitespace and case."""
    return spark.read.csv(
        path,
        schemas.SKILL_ALIASES,
        header=True,
        enforceSchema=False,
        multiLine=True,
        escape='"',
    )


def _mapping_to_dict(node: yaml.Node | None) -> dict[str, yaml.Node]:
    return (
        {key.value: value for key, value in node.value}
        if isinstance(node, yaml.MappingNode)
        else {}
    )


def _parse_registry_entries(text: str) -> Iterator[dict[str, str]]:
    # Keep scalars as raw strings so a slug like "007" or "no" is not coerced to a number or boolean.
    document = yaml.compose(text, getattr(yaml, "CSafeLoader", yaml.SafeLoader))
    companies = _mapping_to_dict(document).get("companies")
    for entry in companies.value if isinstance(companies, yaml.SequenceNode) else []:
        yield {
            name: node.value
            for name, node in _mapping_to_dict(entry).items()
            if isinstance(node, yaml.ScalarNode) and node.tag != _YAML_NULL
        }


def _parse_registries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(name, pa.string()) for name in (*_ENTRY_FIELDS, "origin")])
    for batch in batches:
        for file in batch.to_pylist():
            entries = enumerate(_parse_registry_entries(file["value"]))
            rows = [
                entry | {"origin": f"{file['file_name']}:{index}"}
                for index, entry in entries
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)


def _id_or_hash(id_col: str, origin_col: str) -> Column:
    """Return the explicit ID, falling back to a deterministic hash of the entry's file name and position."""
    return F.coalesce(
        F.col(id_col).try_cast("bigint"),
        F.shiftrightunsigned(F.xxhash64(origin_col), 1),
    )


def read_board_registry(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``companies`` list, whose entries have ``name``, ``ats``, ``slug`` and an optional ``board_id``."""
    registries = spark.read.text(path, wholetext=True).select(
        "value", "_metadata.file_name"
    )
    schema_ddl = ", ".join(f"{name} STRING" for name in (*_ENTRY_FIELDS, "origin"))
    entries = registries.mapInArrow(_parse_registries, schema_ddl)
    return entries.withColumn("board_id", _id_or_hash("board_id", "origin")).select(
        *_ENTRY_FIELDS
    )


def read_profiles(spark: SparkSession, path: str) -> DataFrame:
    """Read one profile object or an array of profiles per file. Raise on malformed JSON or a type mismatch.

    A missing ``profile_id`` defaults to a hash of the file name plus the profile's position in the file.
    """
    text = F.regexp_replace("value", r"^\uFEFF", "")
    parse_error = F.raise_error(
        F.concat(F.lit("Not a JSON object or array: "), "_metadata.file_path")
    )
    validated_json = F.when(is_json_object(text) | is_json_array(text), text).otherwise(
        parse_error
    )
    parsed = F.from_json(
        validated_json, ArrayType(schemas.CANDIDATE_PROFILES), {"mode": "FAILFAST"}
    )
    first_id = F.shiftrightunsigned(F.xxhash64("_metadata.file_name"), 2).alias(
        "first_id"
    )
    entries = spark.read.text(path, wholetext=True).select(
        first_id, F.posexplode(parsed).alias("place", "profile")
    )
    profile_id = F.coalesce("profile.profile_id", F.col("first_id") + F.col("place"))
    profiles = entries.select(
        F.col("profile").withField("profile_id", profile_id).alias("profile")
    )
    return materialize(profiles.dropna()).select("profile.*")
