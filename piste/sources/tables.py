"""Read the raw tables and bronze batches under their declared schemas."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from piste import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table of a data folder, ``{root}/{name}.parquet``."""
    return spark.read.parquet(table_path(root, name))


def conform(col: Column, source: T.DataType, target: T.DataType) -> Column:
    """Cast a column of one nested type to another, field by field.

    Struct fields are matched by name: fields the target lacks are dropped,
    fields the source lacks become null, and leaves are cast (so a numeric
    ``cmp_id`` becomes its decimal text).  Arrays and maps are conformed
    element-wise.
    """
    if source == target:
        return col
    if isinstance(target, T.StructType):
        if not isinstance(source, T.StructType):
            return F.lit(None).cast(target)
        present = {f.name: f.dataType for f in source.fields}
        fields = []
        for f in target.fields:
            if f.name in present:
                fields.append(conform(col.getField(f.name), present[f.name], f.dataType).alias(f.name))
            else:
                fields.append(F.lit(None).cast(f.dataType).alias(f.name))
        return F.when(col.isNull(), F.lit(None).cast(target)).otherwise(F.struct(*fields))
    if isinstance(target, T.ArrayType):
        if not isinstance(source, T.ArrayType):
            return F.lit(None).cast(target)
        return F.transform(col, lambda x: conform(x, source.elementType, target.elementType))
    if isinstance(target, T.MapType):
        if not isinstance(source, T.MapType):
            return F.lit(None).cast(target)
        return F.transform_values(
            F.transform_keys(col, lambda k, _: conform(k, source.keyType, target.keyType)),
            lambda _, v: conform(v, source.valueType, target.valueType))
    if isinstance(source, (T.StructType, T.ArrayType, T.MapType)):
        if isinstance(target, T.StringType):
            return F.to_json(col)
        return F.lit(None).cast(target)
    return col.try_cast(target)


def conform_frame(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns from ``df``, conformed to their types."""
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in schema.fields:
        if f.name in present:
            cols.append(conform(F.col(f"`{f.name}`"), present[f.name], f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_bronze(spark: SparkSession, *paths: str) -> DataFrame:
    """Every landed batch as one bronze DataFrame under the declared schema.

    Batches are read together with ``mergeSchema`` when their types agree.
    When they conflict (say, ``cmp_id`` stored as a number in one file and
    as text in another) files are grouped by the schema in their footers,
    each group is conformed on its own and the results are unioned by name.  Extra fields are dropped and rows are never
    deduplicated here.
    """
    if not paths:
        raise ValueError("read_bronze needs at least one path")
    try:
        merged = spark.read.option("mergeSchema", "true").parquet(*paths)
        return conform_frame(merged, schemas.BRONZE)
    except Exception as exc:
        if "CANNOT_MERGE" not in str(exc):
            raise
    alike: dict[str, list[str]] = {}
    for file in spark.read.parquet(*paths).inputFiles():
        alike.setdefault(spark.read.parquet(file).schema.json(), []).append(file)
    return union_batches([spark.read.parquet(*files) for files in alike.values()], schemas.BRONZE)


def union_batches(frames, schema: T.StructType = schemas.BRONZE) -> DataFrame:
    """Bag union of batches whose schemas differ, under one declared schema.

    Each frame is conformed first (so an int ``cmp_id`` in one batch and a
    string in another both become text), then frames are unioned by name.
    Rows are never deduplicated.
    """
    frames = [conform_frame(f, schema) for f in frames]
    if not frames:
        raise ValueError("union_batches needs at least one frame")
    return reduce(lambda a, b: a.unionByName(b), frames)


def _field_paths(dtype: T.DataType, prefix: str):
    """(path, type) of every leaf and container under ``dtype``."""
    if isinstance(dtype, T.StructType):
        for f in dtype.fields:
            name = f"{prefix}.{f.name}" if prefix else f.name
            yield name, f.dataType.simpleString()
            yield from _field_paths(f.dataType, name)
    elif isinstance(dtype, T.ArrayType):
        yield from _field_paths(dtype.elementType, prefix + "[]")
    elif isinstance(dtype, T.MapType):
        yield from _field_paths(dtype.valueType, prefix + "{}")


def batch_schema_report(spark: SparkSession, paths) -> DataFrame:
    """One row per batch path, field path and type, so drift can be queried.

    Only file footers are read: each batch's schema comes from its Parquet
    metadata, so the report costs one schema lookup per batch.
    """
    rows = []
    for path in paths:
        for field, type_name in _field_paths(spark.read.parquet(path).schema, ""):
            rows.append((path, field, type_name))
    return spark.createDataFrame(rows, "batch string, field string, type string")


def comp_docs(spark: SparkSession, root: str) -> DataFrame:
    """The landed bronze rows of a data folder (table ``comp_docs``)."""
    return read_bronze(spark, table_path(root, "comp_docs"))


def register_bronze(spark: SparkSession, bronze: DataFrame, name: str = "results_bronze") -> DataFrame:
    """Register bronze for SQL users as ``results_bronze``."""
    bronze.createOrReplaceTempView(name)
    return spark.table(name)
