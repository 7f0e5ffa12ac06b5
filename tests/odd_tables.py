"""Small synthetic input tables covering the edge cases that the schemas allow.

Includes nulls, duplicate rows, ties, extreme and negative IDs, cycles, zero and identical vectors, malformed files,
and skew: one user, one item and one duplicated row each account for a large share of the event log.
"""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfrank.schemas import FEATURES

MAX_LONG = 2**63 - 1
USERS = [7, -3, 0, 2**31, MAX_LONG, *range(100, 125)]
ITEMS = [7, -9, 0, 2**40, MAX_LONG, *range(110, 131)]
START_MS = 1_709_510_400_000
DAY_MS = 86_400_000

LONG = pa.int64()
TEXT = pa.string()
VECTOR = pa.list_(pa.float32())

# Deliberately malformed input files.
CSV_FILES = {
    "plain.csv": "timestamp,visitorid,event,itemid\n1,2,view,7\n\n1,2,view,7\n,,,\n5,6,transaction,999",
    "a b+c.csv": 'itemid,"event",search,visitorid,timestamp\r\n"7","a ""b"", c","é,",-4,""\r\n999, view,,1,2\r\n\r\n',
    "twice.csv": "event,timestamp,visitorid,itemid,event\nview,1,2,110,other\nevent,timestamp,visitorid,itemid,event\n",
    "numbers.csv": (
        f"timestamp,visitorid,event,itemid\n{MAX_LONG},{-MAX_LONG - 1},view,007\n{MAX_LONG + 1},1,view,1\n+1,1,view,1\n"
        "1.0,1,view,1\n 1,1,view,1\n١,1,view,1\n-,1,view,1\n"
    ),
    "quotes.csv": (
        'timestamp,visitorid,event,itemid\n1,2,vi"ew,3\n1,2,"view,3\n1,2,"view"x,3\n1,2,view\n1,2,view,3,\n \n'
    ),
    "short_header.csv": "timestamp,visitorid,Event,itemid\n1,2,view,3\n",
    "broken_header.csv": 'timestamp,visitorid,event,itemid,"x\n1,2,view,3,4\n',
    "blank_header.csv": "\ntimestamp,visitorid,event,itemid\n",
    "header_only.csv": "timestamp,visitorid,event,itemid\n",
    "empty.csv": "",
}

CATEGORIES = [
    (1, None),
    (2, 1),
    (3, 2),
    (4, 3),
    (5, 4),
    (12, 5),
    (20, 21),
    (21, 22),
    (22, 20),
    (30, 30),
    (40, 404),
]


def _make_events(rng):
    timestamps = [
        None,
        0,
        1_709_510,
        *(START_MS + step * DAY_MS // 2 - step % 3 for step in range(40)),
    ]
    event_types = ["view"] * 8 + [
        "addtocart",
        "transaction",
        "transaction",
        "View",
        "view ",
        "",
        "a\nb",
        None,
    ]
    users = [None, *USERS, *[7] * 12]
    items = [None, 555, *ITEMS, *[110] * 10]
    rows = [
        (
            *map(rng.choice, (timestamps, users, event_types, items)),
            rng.choice([None, 1]),
        )
        for _ in range(420)
    ]
    isolated_events = [
        (START_MS, 900, "view", 901, None),
        (START_MS, 902, "transaction", 903, None),
    ]
    return (
        rows
        + rows[:20]
        + isolated_events
        + [(START_MS + DAY_MS, 7, "view", 110, None)] * 150
    )


def _versions(rng):
    texts = [
        None,
        "",
        " padded ",
        'say "hi", twice',
        "back\\slash\\",
        "two\nlines",
        "cr\r\nlf",
        "é",
        "z",
        "🧦",
        "￮",
    ]
    values_by_property = {
        "categoryid": [
            None,
            "012",
            "12.0",
            " 12",
            "77",
            *(str(category) for category, _ in CATEGORIES * 2),
        ],
        "available": [None, "0", "0", "1", "00"],
    }
    property_names = [
        None,
        "categoryid",
        "categoryid",
        "available",
        "price",
        "color",
        "Color",
        "net wt.kg",
    ]
    timestamps = [None, *(START_MS + day * DAY_MS for day in (0, 1, 9, 15))]
    items = [None, 556, *ITEMS, *[110] * 10]
    sampled_names = [rng.choice(property_names) for _ in range(160)]
    rows = [
        tuple(
            map(
                rng.choice,
                (timestamps, items, [name], values_by_property.get(name, texts)),
            )
        )
        for name in sampled_names
    ]
    return [*rows, *rows[:9], (1, 557, None, "only a nameless value")]


def _make_vectors(rng, ids):
    """Return random (id, vector) pairs, starting with a zero vector, two identical vectors and a scaled-up copy."""
    vectors = [[rng.randint(-16, 16) / 32 for _ in range(64)] for _ in ids]
    vectors[:4] = [
        [0.0] * 64,
        vectors[1],
        vectors[1],
        [40 * value for value in vectors[1]],
    ]
    return list(zip(ids, vectors, strict=True))


def _make_snapshots(rng, ids, epochs):
    return [
        (key, epoch, vec)
        for epoch in epochs
        for key, vec in _make_vectors(rng, rng.sample(ids, len(ids) - 4))
    ]


def _make_candidates(rng):
    sizes = [len(ITEMS), 1, 2, 9, 10, 11, *(rng.randint(3, 20) for _ in USERS[5:])]
    scores = [0.0, -0.0001, 0.0625, 0.125, 0.5, 0.5, -3.0, 900.0]
    user_list_sizes = zip([*USERS, 808], sizes, strict=True)
    return [
        (user, item, rng.choice(scores))
        for user, size in user_list_sizes
        for item in rng.sample([*ITEMS, 809], size)
    ]


def random_tree(rng, n_leaves, thresholds=(0.0, 0.125, 0.5, 1.0, 5.0, 9.5)):
    """Return a random decision tree as rows of (node, feature, threshold, left_child, right_child, value)."""

    def make_leaf(node_id):
        return node_id, "leaf", 0.0, -1, -1, rng.randint(-8, 8) / 16

    nodes = [make_leaf(0)]
    for _ in range(n_leaves - 1):
        node_id = rng.choice([node[0] for node in nodes if node[1] == "leaf"])
        nodes[node_id] = (
            node_id,
            rng.choice(FEATURES),
            rng.choice(thresholds),
            len(nodes),
            len(nodes) + 1,
            9.0,
        )
        nodes += [make_leaf(len(nodes)), make_leaf(len(nodes) + 1)]
    return nodes


def write_rows(path: Path, rows, **column_types) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(column_types)), path)
    return str(path)


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)

    def write(name, rows, **column_types):
        write_rows(folder / f"{name}.parquet", rows, **column_types)

    write(
        "visitor_events",
        _make_events(rng),
        timestamp=LONG,
        visitorid=LONG,
        event=TEXT,
        itemid=LONG,
        receipt=LONG,
    )
    write("event_files", CSV_FILES.items(), file_name=TEXT, csv_text=TEXT)
    write(
        "item_props_a",
        _versions(rng),
        timestamp=LONG,
        itemid=LONG,
        property=TEXT,
        value=TEXT,
    )
    reordered = [
        (item, timestamp, value, name)
        for timestamp, item, name, value in _versions(rng)
    ]
    write(
        "item_props_b",
        reordered,
        itemid=LONG,
        timestamp=LONG,
        value=TEXT,
        property=TEXT,
    )
    write("category_tree", CATEGORIES, categoryid=LONG, parentid=LONG)
    write(
        "user_vectors",
        _make_vectors(rng, [*USERS[1:20], 7, 810]),
        user_id=LONG,
        vec=VECTOR,
    )
    write(
        "item_vectors", _make_vectors(rng, [*ITEMS[:19], 811]), item_id=LONG, vec=VECTOR
    )
    write(
        "user_snapshots",
        _make_snapshots(rng, USERS, [0, 2, 3, 17]),
        user_id=LONG,
        epoch=pa.int32(),
        vec=VECTOR,
    )
    write(
        "item_snapshots",
        _make_snapshots(rng, ITEMS, [0, 1, 3, 17]),
        item_id=LONG,
        epoch=pa.int32(),
        vec=VECTOR,
    )
    write(
        "candidate_lists",
        _make_candidates(rng),
        user_id=LONG,
        item_id=LONG,
        score=pa.float32(),
    )
    trees = [
        (2 * i, *node)
        for i, n_leaves in enumerate([1, 2, 7, 70, 5])
        for node in random_tree(rng, n_leaves)
    ]
    numeric_columns = {
        "threshold": pa.float64(),
        "left_child": LONG,
        "right_child": LONG,
        "value": pa.float64(),
    }
    write("ranker_nodes", trees, tree=LONG, node=LONG, feature=TEXT, **numeric_columns)
    return str(folder)
