"""Plan data transfers between shards by solving a minimum-cost flow over their sizes."""

from collections import defaultdict, deque
from collections.abc import Callable, Hashable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

_SOURCE = "source"
_SINK = "sink"
_BACKBONE = "backbone"


class Transfer(NamedTuple):
    """A transfer of ``size`` bytes from the old shard ``source`` to the new shard ``target``."""

    source: int
    target: int
    size: int


def plan_transfers(
    sizes: Sequence[int],
    capacities: Sequence[int],
    zone_of: Callable[[int], Hashable] = lambda shard: 0,
) -> list[Transfer]:
    """Plan transfers from shards of ``sizes`` to shards of ``capacities``, minimizing bytes moved.

    Bytes that stay in the same shard have zero cost and appear as a self-transfer. Ties are broken
    by minimizing cross-zone traffic. Transfers are routed through one node per zone, so the
    network grows linearly rather than quadratically with the number of shards.
    """
    total = sum(sizes)
    if total > sum(capacities):
        raise ValueError(
            f"{total:,} bytes do not fit into a capacity of {sum(capacities):,}"
        )
    network = _ResidualNetwork()
    for shard, size in enumerate(sizes):
        network.connect(_SOURCE, ("old", shard), size, cost=0)
        network.connect(("old", shard), ("new", shard), size, cost=0)
        network.connect(("old", shard), ("zone", zone_of(shard)), size, cost=2)
    for shard, capacity in enumerate(capacities):
        network.connect(("zone", zone_of(shard)), ("new", shard), capacity, cost=0)
        network.connect(("new", shard), _SINK, capacity, cost=0)
    for zone in dict.fromkeys(map(zone_of, range(max(len(sizes), len(capacities))))):
        network.connect(("zone", zone), _BACKBONE, total, cost=1)
        network.connect(_BACKBONE, ("zone", zone), total, cost=0)
    network.send_cheapest_flow()
    transfer_sizes = defaultdict(int)
    for path, flow in network.take_flow_apart():
        (_, source), (_, target) = path[0].head, path[-1].tail
        transfer_sizes[source, target] += flow
    return [
        Transfer(*shard_pair, size)
        for shard_pair, size in sorted(transfer_sizes.items())
    ]


@dataclass(eq=False, slots=True)
class _Arc:
    tail: Hashable
    head: Hashable
    room: int
    cost: int
    is_forward: bool
    back: "_Arc | None" = None


class _ResidualNetwork:
    """A residual network. An arc's flow is the residual capacity (``room``) of its reverse arc."""

    def __init__(self):
        self._arcs: dict[Hashable, list[_Arc]] = defaultdict(list)

    def connect(self, tail: Hashable, head: Hashable, capacity: int, cost: int) -> None:
        forward = _Arc(tail, head, capacity, cost, True)
        forward.back = _Arc(head, tail, 0, -cost, False, forward)
        self._arcs[tail].append(forward)
        self._arcs[head].append(forward.back)

    def send_cheapest_flow(self) -> None:
        """Solve min-cost flow by successive shortest paths, pushing a blocking flow per search."""

        def is_admissible(arc: _Arc) -> bool:
            return arc.room > 0 and distances.get(arc.head) == _extend_distance(
                distances[arc.tail], arc
            )

        while _SINK in (distances := self._distances()):
            for path in self._paths(is_admissible):
                _push_flow(path, min(arc.room for arc in path))

    def take_flow_apart(self) -> Iterator[tuple[list[_Arc], int]]:
        """Decompose the flow into (path, flow) pairs, removing it from the network."""
        for path in self._paths(lambda arc: arc.is_forward and arc.back.room > 0):
            flow = min(arc.back.room for arc in path)
            _push_flow(path, -flow)
            yield path, flow

    def _distances(self) -> dict[Hashable, tuple[int, int]]:
        """Return each node's minimum (cost, hops) from the source.

        Breaking ties by hop count rules out zero-cost cycles.
        """
        distances = {_SOURCE: (0, 0)}
        queue = deque([_SOURCE])
        while queue:
            for arc in self._arcs[queue.popleft()]:
                distance = _extend_distance(distances[arc.tail], arc)
                if arc.room > 0 and (
                    arc.head not in distances or distance < distances[arc.head]
                ):
                    distances[arc.head] = distance
                    queue.append(arc.head)
        return distances

    def _paths(self, is_usable: Callable[[_Arc], bool]) -> Iterator[list[_Arc]]:
        """Yield source-to-sink paths over usable arcs.

        The caller must make at least one arc of each path unusable before requesting the next.
        """
        remaining_arcs = {node: deque(arcs) for node, arcs in self._arcs.items()}
        path = []
        while remaining_arcs.get(_SOURCE):
            node = path[-1].head if path else _SOURCE
            if node == _SINK:
                yield path
                path = []
            elif not remaining_arcs[node]:
                remaining_arcs[path.pop().tail].popleft()
            elif is_usable(remaining_arcs[node][0]):
                path.append(remaining_arcs[node][0])
            else:
                remaining_arcs[node].popleft()


def _extend_distance(distance: tuple[int, int], arc: _Arc) -> tuple[int, int]:
    return distance[0] + arc.cost, distance[1] + 1


def _push_flow(path: list[_Arc], flow: int) -> None:
    for arc in path:
        arc.room -= flow
        arc.back.room += flow
