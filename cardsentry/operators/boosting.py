"""Boosted trees for many parameter sets and folds, grown together.

Every fold of every trial is a model of its own. Rows lie in blocks of binned features,
once for each fold, with the gaps filled as that fold's training rows teach. Where one block
holds a whole fold, the task that has the block grows a model from its first tree to its last.
With more rows, one Spark job grows the current tree of every model by one level: tasks add up
gradients per node, feature and bin, the sums of a model are brought together, and the best
splits go into the next job. Each model goes on at its own pace, so shallow trees do not wait
for deep ones.

Part of each fold's training rows is only watched: a model stops once they show no better
log loss for some trees, and keeps the trees up to the best one. The fold's own rows take no
part in growing or stopping.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 32
WHOLE_ROWS = 1_000_000  # a fold of up to so many rows is one block
BLOCK_ROWS = 100_000  # rows of a block where a fold has several
JOINT_BINS = 1024  # joint values of columns that are counted at once
GROW, WATCH, HOLD = range(3)  # what a row is for in a fold
PATIENCE = 10  # trees without a better loss on the watched rows
AFRESH_EVERY = 40  # stored margins until they are added up afresh, which cuts their lineage
FEW_SPLITS = 32  # splits of a level that are applied one after the other
FEW_NODES = 512  # open nodes whose sums are small enough to add up without a shuffle


class Tree(NamedTuple):
    """Nodes as arrays. A row goes on to ``child``, or the node after it if its bin exceeds
    ``cut``; a leaf leads to itself. ``cover`` is the weight of a node's rows."""

    feature: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    value: np.ndarray
    cover: np.ndarray
    gain: np.ndarray

    def below(self, bins: np.ndarray, node: np.ndarray, level: np.ndarray) -> np.ndarray:
        """The node that each row goes on to from ``node``, which is one of ``level`` or a leaf above.

        ``bins`` has a line for each feature. The array ``node`` may be changed.
        """
        node = node.astype(np.min_scalar_type(len(self.child)), copy=False)
        inner = level[self.child[level] != level]
        if len(inner) <= FEW_SPLITS:
            # Small whole numbers in a line are compared and added many at a time.
            for at in inner.tolist():
                step = (bins[self.feature[at]] > self.cut[at]).astype(node.dtype)
                step += node.dtype.type(self.child[at] - at)
                step *= node == at
                node += step
            return node
        at = node.astype(np.intp)
        cell = _taken(self.feature * bins.shape[1], at)
        cell += np.arange(bins.shape[1])
        right = _taken(bins.ravel(), cell) > _taken(self.cut, at)
        return _taken(self.child.astype(node.dtype), at) + right

    def next_level(self, level: np.ndarray) -> np.ndarray:
        """The children of the nodes ``level``."""
        left = self.child[level[self.child[level] != level]]
        return np.concatenate([left, left + 1])

    def leaves(self, bins: np.ndarray, depth: int) -> np.ndarray:
        """The node that each row reaches within ``depth`` levels; ``bins`` has a line for each feature."""
        node, level = np.zeros(bins.shape[1], np.uint8), np.zeros(1, np.int64)
        for _ in range(depth):
            node, level = self.below(bins, node, level), self.next_level(level)
        return node


def _taken(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """``values`` at places that are known to exist, which saves a check of each."""
    return values.take(at, mode="clip")


def _leaves(nodes: np.ndarray, values: np.ndarray, cover: np.ndarray) -> Tree:
    size = len(nodes)
    return Tree(np.zeros(size, np.int64), np.full(size, 255, np.uint8), nodes, values.astype(np.float32), cover, np.zeros(size))


@dataclass
class Model:
    """One parameter set on one fold, and the trees it has so far."""

    number: int
    fold: int
    params: dict
    seed: int
    patience: int | None
    trees: list[Tree] = field(default_factory=list)
    stored: int = 0  # trees that the stored margins hold
    best: tuple[float, int] = (float("inf"), 0)
    done: bool = False
    sums: np.ndarray | None = None  # of the open nodes, where all are at hand

    def __post_init__(self):
        self.plant()

    def plant(self) -> None:
        """Begin the next tree."""
        rng = np.random.default_rng([self.seed, self.number, len(self.trees)])
        features = self.params["features"]
        count = max(1, round(self.params.get("colsample_bytree", 1.0) * features))
        self.columns = np.sort(rng.permutation(features)[:count])
        self.level, self.open = 0, np.zeros(1, np.int64)
        self.counted, self.above = self.open, None
        self.tree = _leaves(np.zeros(1, np.int64), np.zeros(1), np.zeros(1))

    def task(self) -> tuple:
        """What the tasks need to know for the next level."""
        return (
            self.number, self.trees[self.stored :], len(self.trees), self.tree, self.level, self.counted, self.columns,
            self.params.get("subsample", 1.0), self.params["max_depth"],
        )

    def complete(self, sums: np.ndarray) -> np.ndarray:
        """The sums of all open nodes, from those of the counted ones and of the nodes above."""
        if self.above is not None:
            pairs = np.stack([sums, self.above - sums], axis=1)
            right = self.counted != self.below[::2]
            pairs[right] = pairs[right, ::-1]
            sums = pairs.reshape(-1, *sums.shape[1:])[np.isin(self.below, self.open)]
        self.sums = sums
        return sums.astype(np.float32)

    def grow(self, loss: float | None, splits: tuple) -> None:
        """Take the level's best splits; ``loss`` is that of the trees before this one."""
        if self.level == 0 and self.patience is not None:
            if loss < self.best[0]:
                self.best = (loss, len(self.trees))
            elif len(self.trees) - self.best[1] >= self.patience:
                self.done = True
                return
        feature, cut, gain, values, weights = splits
        chosen = np.flatnonzero(gain > max(self.params.get("gamma", 0.0), 1e-9))
        nodes, first = self.open[chosen], len(self.tree.child)
        new = np.arange(first, first + 2 * len(chosen))
        grown = _leaves(new, self.params["learning_rate"] * values[chosen].ravel(), weights[chosen].ravel())
        self.tree = Tree(*map(np.append, self.tree, grown))
        if self.level == 0:
            self.tree.cover[0] = weights[0].sum()
        self.tree.feature[nodes], self.tree.cut[nodes] = self.columns[feature[chosen]], cut[chosen]
        self.tree.child[nodes], self.tree.gain[nodes] = new[::2], gain[chosen]
        self.level += 1
        self.open = self.counted = new[weights[chosen].ravel() >= 2 * self.params.get("min_child_weight", 1.0)]
        self.above = None
        if self.sums is not None:
            # Of two children only the lighter one is counted; the other has the rest.
            pairs = np.isin(new, self.open).reshape(-1, 2).any(axis=1)
            self.above, self.below = self.sums[chosen[pairs]], new.reshape(-1, 2)[pairs].ravel()
            self.counted, self.sums = self.below[::2] + weights[chosen[pairs]].argmin(axis=1), None
        if self.level == self.params["max_depth"] or not len(self.open):
            self.trees.append(self.tree)
            # A tree without a split adds nothing, and neither would the next ones.
            self.done = len(self.trees) >= self.params["n_estimators"] or len(self.tree.child) == 1
            self.plant()

    def kept(self) -> list[Tree]:
        return self.trees if self.patience is None else self.trees[: max(1, self.best[1])]


def settings(params: dict, features: int) -> dict:
    """Parameters of a model on so many features, as the growing of trees takes them."""
    return params | {"features": features, **{c: int(params[c]) for c in ("n_estimators", "max_depth")}}


def best_splits(sums: np.ndarray, params: dict) -> tuple[np.ndarray, ...]:
    """Per node the best feature, bin and gain, and value and weight of both children.

    ``sums`` holds gradient and weight by node, feature and bin. Gains and values follow the
    second-order expansion of the loss with penalties ``reg_alpha`` and ``reg_lambda``.
    """
    alpha, penalty, least = (params.get(k, d) for k, d in (("reg_alpha", 0.0), ("reg_lambda", 1.0), ("min_child_weight", 1.0)))
    left = sums.cumsum(axis=2, dtype=np.float64)
    total = left[:, :1, -1:]
    left = left[:, :, :-1]
    sides = np.stack([left, total - left])
    shrunk = lambda g: np.sign(g) * np.maximum(np.abs(g) - alpha, 0)
    score = lambda s: shrunk(s[..., 0]) ** 2 / (s[..., 1] + penalty + 1e-12)
    gain = np.where((sides[..., 1] >= least).all(axis=0), score(sides).sum(axis=0) - score(total), -np.inf)
    flat = gain.reshape(len(sums), -1)
    at, nodes = flat.argmax(axis=1), np.arange(len(sums))
    feature, cut = np.divmod(at, left.shape[2])
    chosen = sides[:, nodes, feature, cut]
    values = -shrunk(chosen[..., 0]) / (chosen[..., 1] + penalty + 1e-12)
    return feature, cut, flat[nodes, at], values.T, chosen[..., 1].T


class Joint(NamedTuple):
    """Columns that are counted at once: their numbers of bins, and one code per row for all their bins."""

    columns: list[int]
    sizes: list[int]
    code: np.ndarray


def joint_columns(bins: np.ndarray, sizes: dict[int, int]) -> list[Joint]:
    """Columns in few groups with up to ``JOINT_BINS`` joint values; ``sizes`` has the number of bins of each."""
    groups: list[list[int]] = []
    for column in sorted(sizes, key=sizes.get, reverse=True):
        fitting = (g for g in groups if math.prod(sizes[c] for c in g) * sizes[column] <= JOINT_BINS)
        if group := next(fitting, None):
            group.append(column)
        else:
            groups.append([column])
    found = []
    for group in groups:
        code = np.zeros(bins.shape[1], np.uint16)
        for column in group:
            code *= np.uint16(sizes[column])
            code += bins[column]
        found.append(Joint(group, [sizes[c] for c in group], code))
    return found


class Block(NamedTuple):
    """Rows of one fold, those to grow on first, then the watched ones, with all models' margins.

    ``bins`` has a line for each feature.
    """

    number: int
    bins: np.ndarray
    label: np.ndarray
    positive: float  # weight of a positive row
    steps: float  # in each unit of a gradient
    growing: int
    joint: list[Joint]  # of the rows to grow on
    margins: dict[int, np.ndarray]


def _margin(bins: np.ndarray, margin: np.ndarray | None, trees: list[Tree], depth: int) -> np.ndarray:
    """``margin``, or zero, with what ``trees`` add."""
    margin = np.zeros(bins.shape[1], np.float32) if margin is None else margin
    for tree in trees:
        margin = margin + _taken(tree.value, tree.leaves(bins, depth))
    return margin


def _watched_loss(block: Block, margin: np.ndarray) -> float:
    label, margin = block.label[block.growing :] > 0, margin[block.growing :]
    return float((np.where(label, block.positive, 1.0) * np.logaddexp(0, np.where(label, -margin, margin))).sum())


def _slopes(block: Block, margin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient and curvature of the loss at each row to grow on, in whole steps.

    Sums of whole numbers are exact and do not depend on their order.
    """
    label, chance = block.label[: block.growing], 1 / (1 + np.exp(-margin[: block.growing]))
    weight = np.array([block.steps, block.positive * block.steps]).take(label, mode="clip")
    gradient = weight * (chance - label)
    weight *= chance
    weight *= 1 - chance
    return np.rint(gradient, out=gradient), np.rint(weight, out=weight)


def _drawn(block: Block, number: int, count: int, subsample: float) -> np.ndarray | None:
    """Which rows the tree after ``count`` others grows on; None for all."""
    if subsample < 1:
        return np.random.default_rng([block.number, number, count]).random(block.growing, np.float32) < subsample


def _node_sums(
    block: Block, joints: list[Joint], node: np.ndarray, slopes: tuple, drawn: np.ndarray | None, tree: Tree, counted: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Gradient and curvature by node, column and bin, for the nodes ``counted``."""
    slot = rows = None
    if len(tree.child) > 1:
        slots = np.full(len(tree.child), -1)
        slots[counted] = np.arange(len(counted))
        slot = _taken(slots, node[: block.growing])
        rows = np.flatnonzero(slot >= 0 if drawn is None else drawn & (slot >= 0))
        slot = _taken(slot, rows)
    elif drawn is not None:
        rows = np.flatnonzero(drawn)
    if rows is not None:
        slopes = [_taken(s, rows) for s in slopes]
    sums, place = np.zeros((len(counted), len(columns), BINS, 2)), {c: i for i, c in enumerate(columns.tolist())}
    for joint in joints:
        if place.keys().isdisjoint(joint.columns):
            continue
        values = math.prod(joint.sizes)
        cells = (joint.code if rows is None else _taken(joint.code, rows)).astype(np.intp)
        if slot is not None:
            cells += slot * values
        for kind, slope in enumerate(slopes):
            table = np.bincount(cells, slope, len(counted) * values).reshape(-1, *joint.sizes)
            for axis, (column, size) in enumerate(zip(joint.columns, joint.sizes), 1):
                if column in place:
                    others = tuple(i for i in range(1, table.ndim) if i != axis)
                    sums[:, place[column], :size, kind] = table.sum(axis=others)
    sums /= block.steps
    return sums


def _level_sums(block: Block, tasks: list[tuple]) -> Iterator[tuple[int, tuple]]:
    """Per model the watched rows' loss, and the sums of its counted nodes."""
    for number, trees, count, tree, level, counted, columns, subsample, depth in tasks:
        margin = _margin(block.bins, block.margins.get(number), trees, depth)
        loss = _watched_loss(block, margin) if level == 0 else None
        node, drawn = tree.leaves(block.bins, level), _drawn(block, number, count, subsample)
        yield number, (loss, _node_sums(block, block.joint, node, _slopes(block, margin), drawn, tree, counted, columns))


def _grow_whole(block: Block, model: Model) -> Model:
    """Grow all trees of a model whose rows are all in ``block``."""
    margin, joints = np.zeros(block.bins.shape[1], np.float32), block.joint
    sizes = {column: size for joint in joints for column, size in zip(joint.columns, joint.sizes)}
    while not model.done:
        count = len(model.trees)
        if model.level == 0:
            loss, node, level = _watched_loss(block, margin), np.zeros(len(margin), np.uint8), np.zeros(1, np.int64)
            slopes, drawn = _slopes(block, margin), _drawn(block, model.number, count, model.params.get("subsample", 1.0))
            if len(model.columns) < len(sizes):
                # A tree on some of the columns takes fewer groups.
                joints = joint_columns(block.bins[:, : block.growing], {c: sizes[c] for c in model.columns.tolist()})
        sums = _node_sums(block, joints, node, slopes, drawn, model.tree, model.counted, model.columns)
        model.grow(loss, best_splits(model.complete(sums), model.params))
        complete = len(model.trees) > count
        tree = model.trees[-1] if complete else model.tree
        if model.done and not complete:
            break
        node, level = tree.below(block.bins, node, level), tree.next_level(level)
        if complete:
            margin += _taken(tree.value, node)
    return model


def _added(a: tuple, b: tuple) -> tuple:
    return None if a[0] is None else a[0] + b[0], a[1] + b[1]


def bin_edges(rows: DataFrame, features: int) -> list[np.ndarray]:
    """Upper bounds of each feature's bins, at even shares of the rows."""
    shares = [i / BINS for i in range(1, BINS)]
    found = rows.agg(*[F.percentile_approx(F.col("features")[i], shares, 10_000) for i in range(features)])
    return [np.unique(values) for values in found.first()]


def pack(rows: DataFrame, edges: list[np.ndarray]) -> DataFrame:
    """``fold``, ``block`` and, as bytes, ``bins``, ``labels`` and ``roles`` of up to about ``BLOCK_ROWS`` rows.

    ``rows`` has ``fold``, ``block``, ``role``, ``label`` and the array ``features``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, parts = None, []

        def packed() -> pa.RecordBatch:
            bins, labels, roles = (b"".join(column) for column in zip(*parts))
            return pa.RecordBatch.from_pylist([dict(zip(("fold", "block", "bins", "labels", "roles"), (*held, bins, labels, roles)))], _PACKED)

        for batch in batches:
            fold, block = (batch.column(i).to_numpy() for i in (0, 1))
            values = batch.column(4).flatten().to_numpy().reshape(batch.num_rows, -1)
            bins = np.stack([np.searchsorted(e, v) for e, v in zip(edges, values.T)], axis=1).astype(np.uint8)
            role, label = (batch.column(i).to_numpy().astype(np.uint8) for i in (2, 3))
            starts = np.flatnonzero(np.diff(fold, prepend=-1) | np.diff(block, prepend=-1))
            for a, b in zip(starts, [*starts[1:], batch.num_rows]):
                if held != (key := (int(fold[a]), int(block[a]))):
                    if parts:
                        yield packed()
                    held, parts = key, []
                parts.append((bins[a:b].tobytes(), label[a:b].tobytes(), role[a:b].tobytes()))
        if parts:
            yield packed()

    ordered = rows.select("fold", "block", "role", "label", "features").repartition("fold", "block")
    return ordered.sortWithinPartitions("fold", "block", "role").mapInArrow(
        run, "fold int, block int, bins binary, labels binary, roles binary"
    )


_PACKED = pa.schema([("fold", pa.int32()), ("block", pa.int32()), *((c, pa.binary()) for c in ("bins", "labels", "roles"))])


def _arrays(row) -> tuple[np.ndarray, ...]:
    """Binned features with a line for each, labels and roles."""
    labels, roles = (np.frombuffer(row[c], np.uint8) for c in ("labels", "roles"))
    return np.ascontiguousarray(np.frombuffer(row["bins"], np.uint8).reshape(len(labels), -1).T), labels, roles


def blocks_for(rows: int) -> int:
    """In how many blocks a fold of so many rows lies."""
    return 1 if rows <= WHOLE_ROWS else -(-rows // BLOCK_ROWS)


def _shares(models: list[Model], count: int) -> dict[int, int]:
    """One of ``count`` shares for each model, of about equal work in every fold."""
    # A low learning rate takes more trees until the watched rows show no better loss.
    work = lambda m: m.params["max_depth"] * m.params["n_estimators"] / max(1, m.params["n_estimators"] * m.params["learning_rate"] / 10)
    by_fold: dict[int, list[Model]] = {}
    for model in sorted(models, key=work, reverse=True):
        by_fold.setdefault(model.fold, []).append(model)
    turns = [*range(count), *reversed(range(count))]
    return {m.number: turns[i % len(turns)] for of in by_fold.values() for i, m in enumerate(of)}


def grow(packed: DataFrame, models: list[Model], weights: dict[int, float]) -> list[Model]:
    """The models, grown to their end. ``weights`` has the weight of a positive row in each fold."""
    cores = packed.sparkSession.sparkContext.defaultParallelism
    found = packed.select("fold", "block", F.length("labels").alias("rows")).orderBy("fold", "block").collect()
    keys, sizes = [(r["fold"], r["block"]) for r in found], Counter()
    for r in found:
        sizes[r["fold"]] += r["rows"]
    # As fine as the sum over a whole fold can be without loss.
    steps = {fold: 2.0 ** (52 - math.ceil(math.log2(rows * max(1.0, weights[fold])))) for fold, rows in sizes.items()}
    # Few blocks are shared out by models too, so that every core has work.
    most = max(Counter(m.fold for m in models).values())
    groups = min(most, -(-4 * cores // len(keys)))
    place, share = {key: i * groups for i, key in enumerate(keys)}, _shares(models, groups)
    tasks: dict[tuple[int, int], list[Model]] = {}
    for model in models:
        tasks.setdefault((model.fold, share[model.number]), []).append(model)

    def load(row) -> Iterator[tuple[int, tuple]]:
        for group in range(groups):
            if (row["fold"], group) in tasks:
                yield place[row["fold"], row["block"]] + group, ((row["fold"], group), row)

    def block(row) -> Block:
        bins, label, role = _arrays(row)
        used, growing = np.searchsorted(role, [HOLD, WATCH])
        sizes = dict(enumerate((bins[:, :growing].max(axis=1, initial=0).astype(int) + 1).tolist()))
        joint = joint_columns(bins[:, :growing], sizes)
        return Block(row["block"], np.ascontiguousarray(bins[:, :used]), label[:used], weights[row["fold"]], steps[row["fold"]], growing, joint, {})

    alone = len({fold for fold, _ in keys}) == len(keys)
    width = len(keys) * groups if alone else min(len(keys) * groups, 4 * cores if groups > 1 else cores)
    rows = packed.rdd.flatMap(load).partitionBy(width, int).values()
    if alone:
        grown = rows.flatMap(lambda found: (_grow_whole(block(found[1]), model) for model in tasks[found[0]]))
        return sorted(grown.collect(), key=lambda m: m.number)
    _grow_together(rows.mapValues(block), models, share)
    return models


def _summed(found: Iterable[tuple[int, tuple]]) -> dict[int, tuple]:
    sums: dict[int, tuple] = {}
    for number, level in found:
        sums[number] = _added(sums[number], level) if number in sums else level
    return sums


def _grow_together(rows: RDD, models: list[Model], share: dict[int, int]) -> None:
    """Grow the models level by level, each from the sums of all its fold's blocks."""
    context, stores = rows.context, 0
    rows = blocks = rows.persist(StorageLevel.MEMORY_AND_DISK)
    while left := [m for m in models if not m.done]:
        older, few = None, sum(len(m.open) for m in left) <= FEW_NODES
        if not few:
            for model in left:
                model.counted, model.above = model.open, None
        if 2 * sum(len(m.trees) > m.stored for m in left) >= len(left):
            stores, older = stores + 1, blocks
            afresh = stores % AFRESH_EVERY == 0
            blocks = _stored(rows if afresh else blocks, left, share, afresh)
        shared: dict[tuple[int, int], list] = {}
        for model in left:
            shared.setdefault((model.fold, share[model.number]), []).append(model.task())
        sent = context.broadcast((shared, {m.number: m.params for m in left}))

        def sums(part: Iterator[tuple[tuple, Block]], sent=sent) -> Iterator[tuple[int, tuple]]:
            for key, block in part:
                yield from _level_sums(block, sent.value[0].get(key, []))

        def split(found: tuple[int, tuple], sent=sent) -> tuple[int, tuple]:
            number, (loss, level) = found
            return number, (loss, best_splits(level.astype(np.float32), sent.value[1][number]))

        if few:
            parts = blocks.mapPartitions(lambda part, sums=sums: _summed(sums(part)).items()).collect()
            at = {m.number: m for m in left}
            found = {n: (loss, best_splits(at[n].complete(level), at[n].params)) for n, (loss, level) in _summed(parts).items()}
        else:
            width = min(context.defaultParallelism, len(left))
            found = dict(blocks.mapPartitions(sums).reduceByKey(_added, width).map(split).collect())
        for model in left:
            model.grow(*found[model.number])
        if older is not None and older is not rows:
            older.unpersist()
        sent.unpersist()
    blocks.unpersist()
    rows.unpersist()


def _stored(blocks: RDD, models: list[Model], share: dict[int, int], afresh: bool) -> RDD:
    """The blocks with the margins of all complete trees; ``afresh`` if ``blocks`` has no margins yet."""
    shared: dict[tuple[int, int], list] = {}
    for m in models:
        shared.setdefault((m.fold, share[m.number]), []).append((m.number, m.trees[0 if afresh else m.stored :], m.params["max_depth"]))
        m.stored = len(m.trees)
    sent = blocks.context.broadcast(shared)

    def add(found: tuple[tuple, Block]) -> tuple[tuple, Block]:
        key, block = found
        margins = {number: _margin(block.bins, block.margins.get(number), trees, depth) for number, trees, depth in sent.value.get(key, [])}
        return key, block._replace(margins=margins)

    return blocks.map(add).persist(StorageLevel.MEMORY_AND_DISK)


def held_out_scores(packed: DataFrame, models: list[Model]) -> DataFrame:
    """``model``, ``label`` and ``score`` of every row that its model's fold holds out."""
    context = packed.sparkSession.sparkContext
    by_fold: dict[int, list] = {}
    for m in models:
        by_fold.setdefault(m.fold, []).append((m.number, m.kept(), m.params["max_depth"]))
    sent = context.broadcast(by_fold)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                bins, label, role = _arrays(row)
                bins, label = np.ascontiguousarray(bins[:, role == HOLD]), label[role == HOLD].astype(np.int32)
                for number, trees, depth in sent.value.get(row["fold"], []):
                    score = _margin(bins, None, trees, depth)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(label), number, np.int32)), pa.array(label), pa.array(score.astype(np.float64))],
                        ["model", "label", "score"],
                    )

    return packed.mapInArrow(run, "model int, label int, score double")
