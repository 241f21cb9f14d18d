"""Random change logs with many ties and nulls, and pure-Python reference implementations."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable

from hypothesis import HealthCheck, Phase, settings
from hypothesis import strategies as st

from tests.support import change

# Every example runs Spark jobs, so limit the number of examples and disable shrinking.
FEW_EXAMPLES_SETTINGS = settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)

_minute_offsets = st.sampled_from([None, 0, 1, 2])

change_logs = st.lists(
    st.builds(
        change,
        key=st.sampled_from([None, "", "a", "A", "a ", "b"]),
        changed=_minute_offsets,
        arrived=_minute_offsets,
        name=st.sampled_from([None, "", "Ada", "￮", "\U0001f600"]),
        country=st.sampled_from([None, "US", "XX"]),
        deleted=st.sampled_from([None, False, True]),
    ),
    min_size=30,
    max_size=60,
)


def group_by(rows: Iterable, key: Callable) -> dict[object, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def nulls_lowest(*values) -> list[tuple]:
    """Return a sort key that orders None before all other values."""
    return [(value is not None, value) for value in values]


def get_latest_rows(change_log: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list[tuple]:
        _, changed_at, name, dob, country, is_deleted, arrived_at = row
        return nulls_lowest(changed_at, arrived_at, is_deleted, name, dob, country)

    return [
        max(rows, key=sort_key)
        for rows in group_by(change_log, lambda row: row[0]).values()
    ]


def keyed(change_log: Iterable[tuple]) -> list[tuple]:
    return [row for row in change_log if row[0] is not None]


def components(edges: Iterable[tuple]) -> dict[object, set]:
    """Map each node to the set of nodes in its connected component."""
    component_by_node: dict[object, set] = {}
    for src, dst in edges:
        merged = component_by_node.get(src, {src}) | component_by_node.get(dst, {dst})
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node
