"""Test the state classes against built-in containers, using a fake Spark state store."""

import copy
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.keyed import state
from millrace.keyed.agenda import PagedPriorityQueue
from millrace.keyed.extremes import Multiset
from millrace.keyed.panes import compute_chunk_sizes
from millrace.keyed.process import Context
from millrace.keyed.state import ListState, MapState

untimed = settings(deadline=None, database=None)
MAP_ACTIONS = st.sampled_from(["put", "put", "remove", "get", "clear", "reopen"])


class FakeMapState:
    def __init__(self):
        self.entries, self.reads = {}, 0

    def getValue(self, key):
        self.reads += 1
        return copy.deepcopy(self.entries.get(key))

    def updateValue(self, key, value):
        self.entries[key] = copy.deepcopy(value)

    def removeKey(self, key):
        self.entries.pop(key, None)

    def iterator(self):
        return list(self.entries.items())

    def clear(self):
        self.entries.clear()


class FakeListState:
    def __init__(self):
        self.items = []
        self.appendList, self.clear, self.get = (
            self.items.extend,
            self.items.clear,
            self.items.__iter__,
        )


@untimed
@given(st.lists(st.tuples(MAP_ACTIONS, st.integers(0, 5))), st.booleans())
def test_map_state_matches_dict_across_reloads(steps, persist_size):
    store, model = FakeMapState(), {}
    map_state = MapState(store, 0, None, None)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(state, "_MOST_CACHED", 2)
        for i, (action, key) in enumerate([*steps, ("reopen", 0)]):
            if action == "put":
                map_state.put(key, i)
                model[key] = i
            elif action == "remove":
                map_state.remove(key)
                model.pop(key, None)
            elif action == "clear":
                map_state.clear()
                model.clear()
            elif action == "reopen":
                map_state.save()
                map_state = MapState(
                    store, len(map_state) if persist_size else None, None, None
                )
            else:
                assert (map_state.get(key), len(map_state), map_state.export()) == (
                    model.get(key),
                    len(model),
                    model,
                )
    assert store.entries == {(key,): (value, None) for key, value in model.items()}


@untimed
@given(st.lists(st.sampled_from([1, 150, "clear", "reopen"])))
def test_list_state_matches_list_across_reloads(steps):
    store, model = FakeListState(), []
    list_state = ListState(store, 0)
    for step in [*steps, "reopen"]:
        if step == "clear":
            list_state.clear()
            model.clear()
        elif step == "reopen":
            list_state.save()
            list_state = ListState(store, None)
        else:
            list_state.restore(range(step))
            model += range(step)
        assert (list(list_state), len(list_state)) == (model, len(model))


def test_priority_queue_pops_in_order_and_reads_only_due_pages():
    rng = random.Random(0)
    page_store = FakeMapState()
    saved_state = None
    pushed_times = []
    for now in range(0, 1000, 50):
        queue = PagedPriorityQueue(page_store, saved_state, page_items=8, run_items=100)
        reads_before = page_store.reads
        for time in [rng.randrange(now, 1000) for _ in range(3000 if now == 0 else 5)]:
            queue.push((time,), time)
            queue.spill_if_full()
            pushed_times.append(time)
        popped_times = []
        while queue.first() and queue.first() < (now + 50,):
            popped_times.append(queue.pop())
        assert popped_times == sorted(
            time for time in pushed_times if now <= time < now + 50
        )
        assert page_store.reads - reads_before < 3000 / 8 / 5
        saved_state = queue.save()
    assert not page_store.entries


def test_multiset_updates_min_max_with_bounded_page_reads():
    rng = random.Random(1)
    stores = {"pages": FakeMapState(), "directories": FakeMapState()}
    model = Counter()
    for step in range(3000):
        context = Context(())
        reads_before = stores["pages"].reads
        context.states = {
            name: MapState(store, None, None, None) for name, store in stores.items()
        }
        added = [rng.randrange(-400, 400)] if step < 1500 else []
        should_retract = model and (step % 3 == 0 or not added)
        retracted = (
            [rng.choice([min(model), max(model), rng.choice(list(model))])]
            if should_retract
            else []
        )
        model = model + Counter(added) - Counter(retracted)
        _, new_min_max = Multiset(context, "group", page_values=4).exchange(
            retracted, added
        )
        assert new_min_max == ([min(model), max(model)] if model else [])
        assert stores["pages"].reads - reads_before <= 6
        for map_state in context.states.values():
            map_state.save()
    assert not model and not any(store.entries for store in stores.values())


def test_chunk_sizes_fill_any_remaining_pane_capacity():
    for num_rows in range(130):
        sizes = compute_chunk_sizes(num_rows, 60)
        assert sum(sizes) == num_rows and len(sizes) <= num_rows // 60 + 6
        for remaining in range(num_rows % 60 + 1):
            for size in sizes:
                remaining -= size * (size <= remaining)
            assert remaining == 0
