"""Column names and declared schemas shared by all jobs."""

from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


class Side(NamedTuple):
    """Column names for one entity type (user or item)."""

    name: str
    id: str
    log_id: str
    code: str
    views: str
    buys: str
    buy_rate: str

    @property
    def statistics(self) -> tuple[str, str, str]:
        return self.views, self.buys, self.buy_rate


USER = Side(
    "user",
    "user_id",
    "visitorid",
    "userid",
    "user_total_views",
    "user_total_buys",
    "user_buy_rate",
)
ITEM = Side(
    "item",
    "item_id",
    "itemid",
    "itemid",
    "item_total_views",
    "item_total_buys",
    "item_buy_rate",
)
SIDES = (USER, ITEM)

PAIR_KEY = ["user_id", "item_id"]
SPLITS = ("train", "valid", "test")
STATISTICS = (*USER.statistics, *ITEM.statistics)
# Re-ranker input features, in the order the model expects.
FEATURES = ("score", *STATISTICS)

# Candidate columns after each pipeline stage.
FEATURED_COLUMNS = (*PAIR_KEY, *FEATURES)
LABELLED_COLUMNS = (*FEATURED_COLUMNS, "label")
SCORED_COLUMNS = (*LABELLED_COLUMNS, "gbm_score")

_LONG = LongType()
_TEXT = StringType()
_DOUBLE = DoubleType()
_VECTOR = ArrayType(FloatType())


def _schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


EVENTS = _schema(timestamp=_LONG, visitorid=_LONG, event=_TEXT, itemid=_LONG)
DELIVERIES = _schema(file_name=_TEXT, csv_text=_TEXT)
PROPERTIES = _schema(timestamp=_LONG, itemid=_LONG, property=_TEXT, value=_TEXT)
CATEGORIES = _schema(categoryid=_LONG, parentid=_LONG)
SPLIT_EVENTS = _schema(
    user_id=_LONG, item_id=_LONG, event=_TEXT, timestamp=TimestampNTZType()
)
CANDIDATES = _schema(user_id=_LONG, item_id=_LONG, score=FloatType())
TREE_NODES = _schema(
    tree=_LONG,
    node=_LONG,
    feature=_TEXT,
    threshold=_DOUBLE,
    left_child=_LONG,
    right_child=_LONG,
    value=_DOUBLE,
)


def vector_schema(side: Side) -> StructType:
    return _schema(**{side.id: _LONG}, vec=_VECTOR)


def snapshot_schema(side: Side) -> StructType:
    return _schema(**{side.id: _LONG}, epoch=IntegerType(), vec=_VECTOR)


def encoder_schema(side: Side) -> StructType:
    return _schema(**{side.id: _LONG, side.code: IntegerType()})


def statistics_file_schema(side: Side) -> StructType:
    return _schema(
        **{
            side.log_id: _LONG,
            side.views: _LONG,
            side.buys: _LONG,
            side.buy_rate: _DOUBLE,
        }
    )
