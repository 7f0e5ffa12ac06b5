import random
from shelfrank.operators.components import interaction_components
from tests.helpers import assert_rows_equal


def test_long_chain_and_hub_each_form_one_connected_component(table, either_size):
    chain_items = random.Random(2).sample(range(-50, 900), 400)
    chain_edges = [
        (user, item) for user in range(399) for item in chain_items[user : user + 2]
    ]
    hub_edges = [(5_000, item) for item in range(1_000, 1_300)]
    events = table(
        [*chain_edges, *hub_edges, *hub_edges, (1_000, None), (None, 2_000)],
        "user_id long, item_id long",
    )
    components_df = interaction_components(events)
    expected = [
        *(("user", user, min(chain_items), 399, 400) for user in range(399)),
        *(("item", item, min(chain_items), 399, 400) for item in chain_items),
        ("user", 5_000, 1_000, 1, 300),
        *(("item", item, 1_000, 1, 300) for _, item in hub_edges),
    ]
    assert_rows_equal(components_df, expected)
