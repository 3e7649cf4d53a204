"""Import historical row versions delivered as folders of CSV files.

Files are UTF-8 with a header row and RFC 4180 quoting. An empty field is null, and "" is an empty
string. Whitespace and line breaks inside values are preserved.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide.errors import SchemaError
from rowtide.files import HadoopDirectory
from rowtide.operators.repair import import_history
from rowtide.plans.checkpoints import materialize
from rowtide.sources.csv_records import read_records
from rowtide.sources.store import Store
from rowtide.sources.tables import read_table, save_table

QUARANTINE = "import_quarantine"
RECORD = "record"
UNPARSABLE = "unparsable"

CSV_FORMAT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}

_IMPORTED_DELIVERIES_KEY = "imported_deliveries"


def write_delivery(df: DataFrame, folder: str) -> None:
    """Write `df` to a new folder in the delivery CSV format."""
    df.write.options(**CSV_FORMAT).csv(folder)


def read_delivery(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a CSV delivery. The `record` column holds the raw text of corrupt records and is otherwise null.

    The read fails if a header does not match the schema. If any file spans multiple input partitions, record
    boundaries are found in parallel; otherwise each file is read by a single task.
    """
    read_schema = StructType([*schema]).add(RECORD, "string")
    # Spark reads "" as null unless `nullValue` is overridden, so use a sentinel that appears in no file.
    options = {
        **CSV_FORMAT,
        "nullValue": uuid4().hex,
        "columnNameOfCorruptRecord": RECORD,
    }
    later_splits_df = spark.read.text(folder).where(
        F.col("_metadata.file_block_start") > 0
    )
    if later_splits_df.isEmpty():
        return (
            spark.read.schema(read_schema)
            .options(**options)
            .csv(folder, multiLine=True, enforceSchema=False)
        )

    records_df = read_records(spark, folder)
    expected_header = F.array(*(F.lit(name.lower()) for name in schema.names))
    if (
        invalid_header := records_df.where("is_first")
        .where(F.split(F.lower(F.translate("text", '"', "")), ",") != expected_header)
        .first()
    ):
        raise SchemaError(
            f"the header {invalid_header.text[:500]!r} does not name the columns {', '.join(schema.names)}"
        )
    return records_df.where("NOT is_first").select(
        F.inline(F.array(F.from_csv("text", read_schema.toDDL(), options)))
    )


def import_delivery(store: Store, folder: str) -> Store:
    """Append a delivery to the stored table's history, unless the folder has already been imported.

    Unparsable records and those with a null key or period bound go to 'import_quarantine'. Versioning must be off.
    """
    table = read_table(store)
    table.require_versioning(False, "import history")
    location = HadoopDirectory(store.spark, folder).location
    delivery_col = F.lit(location).alias("delivery")
    if (
        _IMPORTED_DELIVERIES_KEY in store
        and not store.read(_IMPORTED_DELIVERIES_KEY)
        .where(F.col("delivery") == location)
        .isEmpty()
    ):
        return store

    records_df = materialize(read_delivery(store.spark, location, table.history.schema))
    table, rejected_df = import_history(
        table, records_df, flaw=F.when(F.col(RECORD).isNotNull(), UNPARSABLE)
    )
    appends = {
        QUARANTINE: rejected_df.select("*", delivery_col),
        _IMPORTED_DELIVERIES_KEY: store.spark.range(0, 1, 1, 1).select(delivery_col),
    }
    return save_table(table, store, append=appends)
