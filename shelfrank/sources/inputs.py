"""A folder of input tables, each stored as ``<name>.parquet``."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfrank import schemas
from shelfrank.functions.forest import Forest
from shelfrank.operators.embeddings import Embeddings
from shelfrank.operators.joins import union_all
from shelfrank.operators.properties import to_versions
from shelfrank.operators.splits import Splits, temporal_split, to_interactions
from shelfrank.sources.models import (
    load_embeddings,
    load_item_vectors,
    load_ranker,
    load_snapshots,
)
from shelfrank.sources.parquet import read_table, table_path

EVENT_LOG = "visitor_events"
DELIVERIES = "event_files"
PROPERTY_EXPORTS = ("item_props_a", "item_props_b")
CATEGORY_TREE = "category_tree"
CANDIDATE_LISTS = "candidate_lists"


class Inputs:
    """Lazily loads each input table and validates it against its declared schema."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def path(self, name: str) -> str:
        return table_path(self.folder, name)

    def table(self, name: str, schema: StructType) -> DataFrame:
        return read_table(self.spark, self.path(name), schema)

    @cached_property
    def events(self) -> DataFrame:
        return self.table(EVENT_LOG, schemas.EVENTS)

    @cached_property
    def interactions(self) -> DataFrame:
        return to_interactions(self.events)

    @cached_property
    def splits(self) -> Splits:
        return temporal_split(self.interactions)

    @cached_property
    def history(self) -> DataFrame:
        return union_all(
            self.table(name, schemas.PROPERTIES) for name in PROPERTY_EXPORTS
        )

    @cached_property
    def versions(self) -> DataFrame:
        return to_versions(self.history)

    @cached_property
    def categories(self) -> DataFrame:
        return self.table(CATEGORY_TREE, schemas.CATEGORIES)

    @cached_property
    def candidates(self) -> DataFrame:
        return self.table(CANDIDATE_LISTS, schemas.CANDIDATES).select(
            schemas.CANDIDATES.names
        )

    @cached_property
    def model(self) -> Embeddings:
        return load_embeddings(self.spark, self.folder)

    @cached_property
    def snapshots(self) -> Embeddings:
        return load_snapshots(self.spark, self.folder)

    @cached_property
    def ranker(self) -> Forest:
        return load_ranker(self.spark, self.folder)

    @cached_property
    def item_vectors(self) -> DataFrame:
        return load_item_vectors(self.spark, self.folder)
