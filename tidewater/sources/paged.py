"""Paged JSON record sources (open-data APIs), read by several Spark tasks at once.

An API that returns a JSON array of records per page (``limit``/``offset``
paging) is read with Spark's Python data source API. Nobody needs to know how many
records there are: of n tasks, each takes every n-th page until it meets an empty one,
which is how such APIs answer past the end. Executors fetch the pages, so the records
never pass through the driver. A failed fetch fails the task (Spark retries it).

The URL template may use ``{page}``, ``{offset}`` and ``{limit}``; ``file://``
URLs work as well as ``http(s)://``.
"""

from __future__ import annotations

import json
import urllib.request

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import ArrayType, DataType, Row, StructType

FORMAT = "tidewater_paged_records"


def _convert(value, data_type: DataType):
    """A parsed JSON value shaped for ``data_type`` (missing keys give None)."""
    if value is None:
        return None
    if isinstance(data_type, StructType):
        if not isinstance(value, dict):
            return None
        return Row(**{f.name: _convert(value.get(f.name), f.dataType) for f in data_type.fields})
    if isinstance(data_type, ArrayType):
        if not isinstance(value, list):
            return None
        return [_convert(v, data_type.elementType) for v in value]
    type_name = data_type.typeName()
    if type_name == "string":
        return value if isinstance(value, str) else json.dumps(value)
    if type_name in ("double", "float"):
        return float(value)
    if type_name in ("integer", "long", "short", "byte"):
        return int(value)
    if type_name == "boolean":
        return bool(value)
    return value


class _FirstPage(InputPartition):
    def __init__(self, page: int):
        super().__init__(page)
        self.page = page


class _PagedReader(DataSourceReader):
    def __init__(self, schema: StructType, options: dict):
        self.schema = schema
        self.template = options["url"]
        self.limit = int(options.get("page_size", "1000"))
        self.tasks = int(options.get("tasks", "8"))
        self.timeout = float(options.get("timeout", "60"))

    def partitions(self):
        return [_FirstPage(i) for i in range(self.tasks)]

    def _page(self, page: int) -> list[dict]:
        url = self.template.format(page=page, offset=page * self.limit, limit=self.limit)
        with urllib.request.urlopen(url, timeout=self.timeout) as response:
            records = json.loads(response.read().decode("utf-8"))
        if not isinstance(records, list):
            raise ValueError(f"page {page} at {url} is not a JSON array of records")
        return records

    def read(self, partition):
        page = partition.page
        while records := self._page(page):
            for record in records:
                yield tuple(_convert(record.get(f.name), f.dataType) for f in self.schema.fields)
            page += self.tasks


class PagedRecords(DataSource):
    """Options: ``url`` (template), ``page_size`` and ``tasks``.

    The record schema is given to the reader (``spark.read.schema(...)``) or as
    the ``schema`` option holding the schema's JSON form.
    """

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self):
        if "schema" not in self.options:
            raise ValueError("paged records need a schema: pass one to the reader")
        return StructType.fromJson(json.loads(self.options["schema"]))

    def reader(self, schema: StructType):
        return _PagedReader(schema, self.options)


def read_paged_records(
    spark: SparkSession,
    url_template: str,
    schema: StructType,
    page_size: int,
    tasks: int = 8,
) -> DataFrame:
    """Every record of a paged JSON API, which must answer an empty array past its last page.

    ``tasks`` is how many pages are fetched at once, and so how hard the API is hit.
    """
    spark.dataSource.register(PagedRecords)
    return (
        spark.read.format(FORMAT)
        .option("url", url_template)
        .option("schema", schema.json())
        .option("page_size", str(page_size))
        .option("tasks", str(tasks))
        .schema(schema)
        .load()
    )
