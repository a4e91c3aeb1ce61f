"""Declared-schema scans of the stored tables.

Every table is read with its schema from :mod:`energy_rules.schemas`, never
inferred. Before a batch scan the schema in the footers of all stored files is
compared with the declared one, so a column of the wrong type, or a missing
column, fails the job up front instead of reading as NULL.
"""

from __future__ import annotations

import os

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from energy_rules.schemas import TABLES


class SchemaMismatchError(ValueError):
    """The stored files do not carry the declared columns and types."""


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def _strip_nullability(dtype: T.DataType) -> T.DataType:
    if isinstance(dtype, T.StructType):
        return T.StructType([
            T.StructField(f.name, _strip_nullability(f.dataType), True) for f in dtype.fields
        ])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_strip_nullability(dtype.elementType), True)
    if isinstance(dtype, T.MapType):
        return T.MapType(_strip_nullability(dtype.keyType), _strip_nullability(dtype.valueType), True)
    return dtype


def check_schema(found: T.StructType, declared: T.StructType, where: str) -> None:
    """Raise :class:`SchemaMismatchError` unless every declared field is present with its type."""
    by_name = {f.name: f for f in found.fields}
    problems = []
    for field in declared.fields:
        got = by_name.get(field.name)
        if got is None:
            problems.append(f"missing column {field.name}")
        elif _strip_nullability(got.dataType) != _strip_nullability(field.dataType):
            problems.append(
                f"column {field.name} is {got.dataType.simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatchError(f"{where}: " + "; ".join(problems))


def read_table(spark: SparkSession, path: str, schema: T.StructType, verify: bool = True) -> DataFrame:
    """Scan parquet at ``path`` with ``schema``; with ``verify`` check the stored schema first.

    The check reads the footers of all files, in parallel, so one file with a
    column of another type fails the job before it starts. A column counts as
    present when some file has it; it is NULL in those that don't. Extra stored
    columns are allowed and pruned away by the declared schema.
    """
    if verify:
        try:
            found = spark.read.option("mergeSchema", "true").parquet(path).schema
        except (PySparkException, Py4JJavaError) as error:
            if "MERGE" not in str(error).upper():
                raise
            raise SchemaMismatchError(f"{path}: files differ in the type of a column") from error
        check_schema(found, schema, path)
    return spark.read.schema(schema).parquet(path)


def read_named_table(spark: SparkSession, tables_dir: str, name: str, verify: bool = True) -> DataFrame:
    """Read one of the stored tables (see :data:`energy_rules.schemas.TABLES`) from ``tables_dir``."""
    return read_table(spark, table_path(tables_dir, name), TABLES[name], verify)


def stream_named_table(spark: SparkSession, source: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Open table ``name`` as a file stream.

    ``source`` is a folder that files of the table land in, a glob, or a
    single parquet file (turned into a one-file glob, since the file stream
    source only lists folders and patterns).
    """
    path = source
    if os.path.isfile(source) or (source.endswith(".parquet") and not os.path.isdir(source)):
        path = source[:-1] + "[" + source[-1] + "]"
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
