"""Read and write folders of JSON page files, each containing one array of records."""

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, struct, to_json

from cadinho.functions.json_text import summarise_records
from cadinho.operators.records import parse_pages_as_strings

PAGE_LIMIT = 1000

_JSON_OPTIONS = {
    "ignoreNullFields": "true",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "timeZone": "UTC",
}


def write_page_files(df: DataFrame, path: str, page_limit: int = PAGE_LIMIT) -> None:
    """Write `df` to a new folder with at most `page_limit` records per file, omitting null fields.

    Spark serialises the records and each task paginates its own partition, which avoids a shuffle.
    """

    def paginate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record for batch in batches for record in batch.column(0).to_pylist()
        )
        while page := list(islice(records, page_limit)):
            yield pa.record_batch({"page": ["[" + ",\n".join(page) + "]"]})

    pages_df = df.select(
        to_json(struct("*"), _JSON_OPTIONS).alias("record")
    ).mapInArrow(paginate, "page string")
    pages_df.write.options(maxRecordsPerFile=1).text(path)


def read_page_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the folder's records into an all-string DataFrame whose columns are the sorted union of their keys.

    Empty files are ignored. Raises `ValueError` with the file path if a file is not a JSON array of objects.
    """
    pages_df = (
        spark.read.text(path, wholetext=True)
        .filter("value <> ''")
        .select("value", "_metadata.file_path")
    )
    return parse_pages_as_strings(pages_df, "value", _discover_keys(pages_df))


def _discover_keys(pages_df: DataFrame) -> list[str]:
    keys = summarise_records(col("value"))["keys"]
    # A null key marks a malformed file.
    key_rows = (
        pages_df.select(
            "file_path", explode(coalesce(keys, array(lit(None)))).alias("key")
        )
        .groupBy("key")
        .agg(F.min("file_path"))
        .collect()
    )
    file_path_by_key = dict(key_rows)
    if None in file_path_by_key:
        raise ValueError(f"{file_path_by_key[None]} is not a JSON array of objects")
    return sorted(file_path_by_key)
