"""Headed UTF-8 CSV exports: read with declared types, binding columns by header name.

Each file's header is read, files are grouped by header, and each group is one Spark read, so
files whose columns come in another order (or carry extra columns) bind by name. Quoted
fields may hold commas, doubled quotes and line breaks, so files are read whole
(``multiLine``): parallelism comes from the number of files.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Text that pandas reads as missing by default, besides the empty field.
NA_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "inferSchema": "false",
    "mode": "FAILFAST",
}


BOM = "\ufeff"


def _strip_bom(df: DataFrame) -> DataFrame:
    """Drop a byte-order mark that a file may carry before its first header name."""
    return df.toDF(*[c.lstrip(BOM) for c in df.columns])


def _reader(spark: SparkSession):
    return spark.read.options(**_OPTIONS)


def list_files(spark: SparkSession, path: str, pattern: str = "*.csv") -> list[str]:
    """The files under ``path`` matching ``pattern``, listed by Spark (no file content read)."""
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path")
    )
    return sorted(r.path for r in listing.collect())


def read_csv_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All CSV files under ``path`` as one typed table.

    Declared columns come first, in declared order, cast from text; columns a file lacks are
    NULL; extra columns follow as text. Empty fields and the pandas missing-value tokens are
    NULL; all other text is kept exactly, leading zeros and line breaks included.
    """
    files = list_files(spark, path)

    def header(f: str) -> tuple[str, ...]:
        return tuple(c.lstrip(BOM) for c in _reader(spark).csv(f).columns)

    with ThreadPoolExecutor(max_workers=8) as pool:
        headers = list(pool.map(header, files))
    groups: dict[tuple[str, ...], list[str]] = {}
    for f, h in zip(files, headers):
        groups.setdefault(h, []).append(f)
    if not groups:
        raise FileNotFoundError(f"no CSV files under {path}")
    parts = [_strip_bom(_reader(spark).csv(files)) for files in groups.values()]
    text = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)

    def clean(c: str):
        v = F.col(f"`{c}`")
        return F.when(v.isin(*NA_TOKENS) | (v == ""), F.lit(None)).otherwise(v)

    declared = {f.name for f in schema.fields}
    typed = [
        (clean(f.name) if f.name in text.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ]
    extra = [clean(c).alias(c) for c in text.columns if c not in declared]
    return text.select(*typed, *extra)


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed CSV files, quoting with doubled quotes; NULL as an empty field and
    text exactly, outer spaces included."""
    exact = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    df.write.mode("overwrite").options(header="true", quote='"', escape='"', **exact).csv(path)
