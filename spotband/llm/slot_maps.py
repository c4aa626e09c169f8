"""Assignment of virtual slots to shards, and rebalancing that moves few slots."""

from collections.abc import Mapping, Sequence

import numpy as np


def balance_slots(
    slot_bytes: Sequence[int],
    num_shards: int,
    current_owners: Sequence[int] | None = None,
    tolerance: float = 0.005,
) -> list[int]:
    """Return the shard for each slot, so that shards are roughly equal in bytes.

    If ``current_owners`` is given, that assignment is updated incrementally: slots on removed shards
    are redistributed, and other slots move only while the largest and smallest shards differ by more
    than ``tolerance`` times the mean. Empty slots are balanced by count. The result is deterministic.
    """
    nonempty_weights = {slot: size for slot, size in enumerate(slot_bytes) if size}
    empty_weights = {slot: 1 for slot, size in enumerate(slot_bytes) if not size}
    shard_by_slot = _assign_slots(
        nonempty_weights, num_shards, current_owners, tolerance
    ) | _assign_slots(empty_weights, num_shards, current_owners, tolerance)
    return [shard_by_slot[slot] for slot in range(len(slot_bytes))]


def _assign_slots(
    weights: Mapping[int, int],
    num_shards: int,
    current_owners: Sequence[int] | None,
    tolerance: float,
) -> dict[int, int]:
    slots_by_shard: list[list[int]] = [[] for _ in range(num_shards)]
    loads = np.zeros(num_shards, np.int64)

    def assign_slot(slot: int, shard: int) -> None:
        slots_by_shard[shard].append(slot)
        loads[shard] += weights[slot]

    retained_slots = {
        slot for slot in weights if current_owners and current_owners[slot] < num_shards
    }
    for slot in sorted(retained_slots):
        assign_slot(slot, current_owners[slot])
    for slot in sorted(
        weights.keys() - retained_slots, key=lambda slot: (-weights[slot], slot)
    ):
        assign_slot(slot, loads.argmin())

    while (imbalance := np.ptp(loads)) > tolerance * loads.mean():
        largest_shard, smallest_shard = loads.argmax(), loads.argmin()
        new_imbalance, slot = min(
            (abs(imbalance - 2 * weights[slot]), slot)
            for slot in slots_by_shard[largest_shard]
        )
        if new_imbalance >= imbalance:
            break
        slots_by_shard[largest_shard].remove(slot)
        loads[largest_shard] -= weights[slot]
        assign_slot(slot, smallest_shard)
    return {slot: shard for shard, slots in enumerate(slots_by_shard) for slot in slots}
