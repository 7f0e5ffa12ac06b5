"""Test queries on a small synthetic shop dataset against hand-computed results.

The event log has 11 events with non-null timestamps, from 1 to 11. The 0.7 quantile is exactly 8 and the 0.85
quantile is 9.5, so the train split ends at 8 (inclusive), validation holds the event at 9, and test the last two.
"""

from datetime import date
from math import exp, log, log2, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from shelfrank.operators.covisits import covisit_candidates, compute_item_neighbours
from tests.helpers import assert_rows_equal
from tests.odd_tables import LONG, TEXT, VECTOR

VIEW = "view"
CART = "addtocart"
BUY = "transaction"
_PROPERTY_VERSION_COLUMNS = {
    "timestamp": LONG,
    "itemid": LONG,
    "property": TEXT,
    "value": TEXT,
}
_SPLIT_COLUMNS = {"threshold": pa.float64(), "left_child": LONG, "right_child": LONG}
COLUMNS = {
    "visitor_events": {
        "timestamp": LONG,
        "visitorid": LONG,
        "event": TEXT,
        "itemid": LONG,
    },
    "event_files": {"file_name": TEXT, "csv_text": TEXT},
    "item_props_a": _PROPERTY_VERSION_COLUMNS,
    "item_props_b": _PROPERTY_VERSION_COLUMNS,
    "category_tree": {"categoryid": LONG, "parentid": LONG},
    "user_vectors": {"user_id": LONG, "vec": VECTOR},
    "item_vectors": {"item_id": LONG, "vec": VECTOR},
    "user_snapshots": {"user_id": LONG, "epoch": pa.int32(), "vec": VECTOR},
    "item_snapshots": {"item_id": LONG, "epoch": pa.int32(), "vec": VECTOR},
    "candidate_lists": {"user_id": LONG, "item_id": LONG, "score": pa.float32()},
    "ranker_nodes": {
        "tree": LONG,
        "node": LONG,
        "feature": TEXT,
        **_SPLIT_COLUMNS,
        "value": pa.float64(),
    },
}


def vec(x, y):
    return [float(x), float(y), *[0.0] * 62]


def make_stump(tree, feature, threshold, left_value, right_value):
    leaves = [
        (tree, 1, "leaf", 0, -1, -1, left_value),
        (tree, 2, "leaf", 0, -1, -1, right_value),
    ]
    return [(tree, 0, feature, threshold, 1, 2, 0), *leaves]


SHOP_TABLES = {
    "visitor_events": [
        (1, 1, VIEW, 10),
        (2, 1, VIEW, 20),
        (3, 1, BUY, 10),
        (4, 2, BUY, 30),
        (5, None, VIEW, 20),
        (6, 2, VIEW, 20),
        (7, 3, VIEW, None),
        (8, 2, "View", 10),
        (9, 4, VIEW, 10),
        (10, 1, CART, 30),
        (11, 1, VIEW, 40),
        (None, 2, VIEW, 20),
        (None, 2, VIEW, 20),
    ],
    "item_props_a": [
        (1, 10, "price", "10"),
        (2, 10, "price", "10"),
        (3, 10, "price", "10"),
        (8, 10, "price", None),
        (1, 10, "categoryid", "3"),
        (None, 20, "categoryid", "3"),
        (1, 30, "categoryid", "03"),
        (1, 40, "categoryid", "3"),
        (5, 30, "available", "0"),
        (5, 20, "available", "0"),
        (1, None, None, "x"),
    ],
    "item_props_b": [
        (3, 10, "price", "9"),
        (9, 10, "price", None),
        (12, 10, "price", "10"),
        (1, 10, "categoryid", "3"),
        (12, 40, "categoryid", "7"),
        (1, 50, "categoryid", "3"),
        (None, 30, "available", "1"),
        (5, 20, "available", "1"),
    ],
    "category_tree": [(1, None), (3, 1), (7, 8), (8, 7), (9, 404)],
    "user_vectors": [(1, vec(1, 0)), (10, vec(0, 1))],
    "item_vectors": [(30, vec(-2, 0)), (10, vec(0, 4)), (20, vec(0, 0))],
    "candidate_lists": [
        (1, 10, 0.25),
        (1, 30, 0.5),
        (1, 60, 0.5),
        (4, 10, 0.25),
        (4, 20, 0.75),
        (5, 60, 1.0),
    ],
    # Decision stump: items with at least one view score 1; all others score 0.
    "ranker_nodes": [
        (0, 0, "item_total_views", 0, 1, 2, 0),
        (0, 1, "leaf", 0, -1, -1, 0),
        (0, 2, "leaf", 0, -1, -1, 1),
    ],
}

# In epoch 0, all 60 items tie, so items 0 to 49 are retrieved. In epoch 2, items 0 to 34 have negative similarity to
# user 1, who gets items 35 to 59 and then 0 to 24. Epoch 1 has no items, and epoch 3 has neither user 1 nor user 2.
SNAPSHOT_TABLES = {
    "user_snapshots": [
        (1, 0, vec(1, 0)),
        (1, 1, vec(1, 0)),
        (1, 2, vec(1, 0)),
        (2, 0, vec(0, 0)),
        (2, 2, vec(0, 0)),
    ]
    + [(9, 3, vec(1, 0))],
    "item_snapshots": [
        (item, epoch, vec(-1 if epoch and item < 35 else 1, 0))
        for item in range(60)
        for epoch in (0, 2, 3)
    ],
}
# Item 10 has exactly two views and item 20 has five. A score of exactly 0 takes the left branch.
TWO_TREES = [
    *make_stump(0, "item_total_views", 2, 0, 1),
    *make_stump(1, "score", 0, 0.5, 0.25),
]
# After sorting, user 1 fills the first test batch: 511 logits are 0, and the logit for the last row's item is -2.
TWO_BATCH_TABLES = {
    "visitor_events": [
        (2, 10, VIEW, 10),
        (2, 1, None, 30),
        *[(2, 1, VIEW, 20)] * 511,
        *[(1, 1, VIEW, 10)] * 3_000,
    ]
}
FIRST_BATCH_LOSS = log(511 + exp(-2)) + 2 / 512
DAY_BOUNDARY_TABLES = {
    "visitor_events": [
        (86_400_000, 4, BUY, 20),
        (86_399_999, 4, VIEW, 20),
        *SHOP_TABLES["visitor_events"],
    ]
}
FIRST_DAY = date(1970, 1, 1)
SECOND_DAY = date(1970, 1, 2)
HEADER = "timestamp,visitorid,event,itemid,transactionid\n"

KNOWN_EVENTS = [
    ("train", 1, 10, 0, 0, VIEW, 1),
    ("train", 1, 20, 0, 1, VIEW, 2),
    ("train", 1, 10, 0, 0, BUY, 3),
    ("train", 2, 30, 1, 2, BUY, 4),
    ("train", 2, 20, 1, 1, VIEW, 6),
    ("train", 2, 10, 1, 0, "View", 8),
    ("test", 1, 30, 0, 2, CART, 10),
]
RANK_2_DISCOUNT = 1 / log2(3)
UNVIEWED = (None, None, None)
SHORT_THIRD = float(np.float32(1 / 3))


def test_covisits_count_distinct_visitors_and_break_ties_by_item_id(table):
    items_by_user = {1: [10, 20, 10, 10, 30], 2: [20, None, 10, 40], 3: [50]}
    events = [
        (user, item, timestamp)
        for user, items in items_by_user.items()
        for timestamp, item in enumerate(items)
    ]
    interactions = table(events, "user_id long, item_id long, timestamp long")
    neighbours = compute_item_neighbours(interactions, k=2)
    assert_rows_equal(
        neighbours,
        [
            (10, 20, 2, 1),
            (10, 30, 1, 2),
            (20, 10, 2, 1),
            (30, 10, 1, 1),
            (40, 10, 1, 1),
        ],
    )
    expected = [
        (user, *candidate) for user in (1, 2) for candidate in [(10, 3, 1), (20, 2, 2)]
    ]
    assert_rows_equal(covisit_candidates(interactions, neighbours, k=2), expected)
