"""Access to a dataset folder, which archives the raw files of all sources as ``<name>.parquet`` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from colophon.jobs.classification import ClassifyOptions
from colophon.models.adapters import SuppliedModel
from colophon.models.linear import BASELINE_MODEL
from colophon.operators.classify import (
    current_inputs,
    build_model_inputs,
    score_current_works,
)
from colophon.operators.conform import conform
from colophon.operators.index_works import get_current_works
from colophon.operators.registry_items import latest_shards
from colophon.operators.registry_works import get_deduplicated_works
from colophon.schemas import parse_schema_json, works_schema
from colophon.sources.landing import land_index_dump, land_shards, write_line_files
from colophon.sources.workspace import Workspace

# The DOI resolver URL and license host used in the archived records.
DOI_RESOLVER = "https://doi.example.org/"
OPEN_LICENSE_HOST = "open-licenses.example/"
CLASSIFY_OPTIONS = ClassifyOptions(resolver=DOI_RESOLVER)

_TABLE_SCHEMAS = {
    "index_lines": "line_id bigint, updated_date date, file_name string, line_text string",
    "registry_shards": "file_path string, landed_at timestamp, file_text string",
    "registry_updates": (
        "update_id bigint, doi string, member_id bigint, indexed_at timestamp, received_at timestamp, item_json string"
    ),
    "work_labels": "label_id bigint, work_id string, is_research boolean, curator string, labeled_at timestamp",
    "delivery_lines": "line_id bigint, file_path string, line_text string",
    "table_schemas": "schema_key string, schema_json string",
}


class Dataset:
    """Provides a dataset folder's tables, commonly derived DataFrames and a per-run workspace."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self.workspace = Workspace(spark)

    def read(self, name: str) -> DataFrame:
        """Read a Parquet table by name."""
        reader = (
            self._spark.read.schema(_TABLE_SCHEMAS[name])
            if name in _TABLE_SCHEMAS
            else self._spark.read
        )
        return reader.parquet(f"{self._folder}/{name}.parquet")

    def schema(self, key: str) -> StructType:
        """Look up a declared schema by key."""
        row = self.read("table_schemas").filter(F.col("schema_key") == key).first()
        if row is None:
            raise KeyError(f"No schema {key!r} is declared")
        return parse_schema_json(row.schema_json)

    def shards(self) -> DataFrame:
        """Return all landed registry shards."""
        return self.read("registry_shards")

    def latest_shards(self) -> DataFrame:
        """Return the shards of the latest registry snapshot."""
        return latest_shards(self.shards())

    def registry_works(self, *fields: str) -> DataFrame:
        """Return the given fields of the latest snapshot's works, deduplicated by DOI."""
        return get_deduplicated_works(
            self.latest_shards(), works_schema("doi", "indexed", *fields)
        )

    def backfile_works(self, *fields: str) -> DataFrame:
        """Return the given fields of works from publishers' back catalogues, which snapshots do not include."""
        return conform(self.read("backfile_works"), works_schema("doi", *fields))

    def updates(self) -> DataFrame:
        """Return all messages from the registry's change feed."""
        return self.read("registry_updates")

    def index_lines(self) -> DataFrame:
        """Return all lines of the index dump."""
        return self.read("index_lines")

    def index_works(self, *attributes: str) -> DataFrame:
        """Return the given attributes of each index work's current version."""
        return get_current_works(self.index_lines(), attributes, DOI_RESOLVER)

    def eligible_inputs(self, *attributes: str) -> DataFrame:
        """Return the model inputs for every eligible line."""
        return build_model_inputs(self.index_lines(), attributes, DOI_RESOLVER).filter(
            "eligible"
        )

    def current_inputs(self, *attributes: str) -> DataFrame:
        """Return the model inputs for each index work's current version, ``eligible`` or not."""
        return current_inputs(
            build_model_inputs(self.index_lines(), attributes, DOI_RESOLVER)
        )

    def scored_works(
        self, *attributes: str, model: SuppliedModel = BASELINE_MODEL
    ) -> DataFrame:
        """Return the predicted label and given attributes of each index work whose current version is eligible."""
        return score_current_works(self.index_lines(), model, attributes, DOI_RESOLVER)

    def json_lines(self) -> DataFrame:
        """Return the lines of all delivered JSON Lines files."""
        return self.read("delivery_lines").filter(
            F.col("file_path").startswith("jsonl/")
        )

    def land_shards(self, shards: DataFrame) -> str:
        """Restore registry shards to the workspace, and return their root folder."""
        land_shards(shards, root := self.workspace.folder("snapshots"))
        return root

    def land_index_dump(self) -> str:
        """Restore the index dump to the workspace, and return its root folder."""
        land_index_dump(self.read("index_lines"), root := self.workspace.folder("dump"))
        return root

    def land_deliveries(self, folder: str) -> str:
        """Restore one folder of delivered text files to the workspace, and return its path."""
        lines = self.read("delivery_lines").filter(
            F.col("file_path").startswith(f"{folder}/")
        )
        write_line_files(lines, root := self.workspace.folder("deliveries"))
        return f"{root}/{folder}"
