"""The dense direction network: scoring, loss, exact gradients and Adam.

A basket's network maps 150 inputs through two ReLU layers of 256 units to
two logits (class 0 falls, class 1 rises or is flat). Weights live in a
table with one row per ``(basket, layer, unit)``: ``w`` is that unit's row of
the layer matrix, in input order, and ``b`` its bias.

How the work is spread:

* Examples never leave the executors. They are stored once and dealt into slices
  of bounded size, so their number grows with the data. For scoring, each slice is
  co-grouped with its weights and goes through NumPy matrix products as an Arrow table.
* In training, a basket whose examples fit one slice takes all its steps in
  one task. For larger ones, each step
  sums the gradient of every slice and adds the sums per ``(basket, layer,
  unit)``. These meet the weights and the optimiser's moments, which are a table
  with the same keys, in a join. All baskets train together, and the driver
  sees neither weights nor gradients.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from trendcast.session import ensure_rdd_checkpoint_dir, ship_package

HIDDEN = (256, 256)
N_CLASSES = 2
# Examples that one task holds in scoring and training.
ROWS_PER_SLICE = 8192

# Default Adam settings of the direction trainer, and the usual epsilon.
LEARNING_RATE = 0.001
BETA1 = 0.9
BETA2 = 0.999
EPSILON = 1e-8
STEPS = 20

WEIGHT_SCHEMA = T.StructType(
    [
        T.StructField("basket", T.StringType()),
        T.StructField("layer", T.IntegerType()),
        T.StructField("unit", T.IntegerType()),
        T.StructField("w", T.ArrayType(T.DoubleType())),
        T.StructField("b", T.DoubleType()),
    ]
)

Net = list[tuple[np.ndarray, np.ndarray]]


# ---------------------------------------------------------------- weights


def nets_from_rows(rows) -> dict[str, Net]:
    """Matrices per basket from ``(basket, layer, unit, w, b)`` rows."""
    by_basket: dict[str, dict[int, dict[int, tuple]]] = {}
    for r in rows:
        by_basket.setdefault(r["basket"], {}).setdefault(int(r["layer"]), {})[int(r["unit"])] = (r["w"], r["b"])
    nets = {}
    for basket, layers in by_basket.items():
        net = []
        for layer in sorted(layers):
            units = layers[layer]
            n = max(units) + 1
            if sorted(units) != list(range(n)):
                raise ValueError(f"basket {basket} layer {layer} has missing units")
            W = np.array([np.asarray(units[j][0], dtype=np.float64) for j in range(n)])
            b = np.array([float(units[j][1]) for j in range(n)], dtype=np.float64)
            net.append((W, b))
        nets[basket] = net
    return nets


def rows_from_nets(nets: dict[str, Net]) -> list[tuple]:
    """Weight rows (basket, layer, unit, w, b) of in-memory networks."""
    out = []
    for basket, net in nets.items():
        for layer, (W, b) in enumerate(net):
            for j in range(W.shape[0]):
                out.append((basket, layer, j, W[j].tolist(), float(b[j])))
    return out


def _weights_table(nets: dict[str, Net]) -> pa.Table:
    """In-memory networks as an Arrow table of weight rows."""
    schema = to_arrow_schema(WEIGHT_SCHEMA)
    return pa.table([pa.array(c, f.type) for c, f in zip(zip(*rows_from_nets(nets)), schema)], schema=schema)


def weights_frame(spark: SparkSession, nets: dict[str, Net]) -> DataFrame:
    """In-memory networks as a weights DataFrame."""
    return spark.createDataFrame(rows_from_nets(nets), WEIGHT_SCHEMA)


def nets_from_arrow(table) -> dict[str, Net]:
    """Matrices per basket from an Arrow table of weight rows."""
    pdf = table.select(["basket", "layer", "unit", "b"]).to_pandas()
    w = table.column("w").combine_chunks()
    lengths = w.value_lengths().to_numpy(zero_copy_only=False)
    flat = w.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    pdf["_start"], pdf["_len"] = starts, lengths
    nets: dict[str, Net] = {}
    for basket, rows in pdf.groupby("basket", sort=True):
        net = []
        for layer, lrows in rows.groupby("layer", sort=True):
            lrows = lrows.sort_values("unit")
            n = len(lrows)
            if lrows["unit"].tolist() != list(range(n)):
                raise ValueError(f"basket {basket} layer {layer} has missing units")
            width = int(lrows["_len"].iloc[0])
            if (lrows["_len"] != width).any():
                raise ValueError(f"basket {basket} layer {layer} has rows of different widths")
            W = np.stack([flat[a : a + width] for a in lrows["_start"].to_numpy()])
            net.append((W, lrows["b"].to_numpy(dtype=np.float64)))
        nets[str(basket)] = net
    return nets


def glorot_net(rng: np.random.Generator, n_inputs: int, hidden=HIDDEN, n_out: int = N_CLASSES) -> Net:
    """Glorot-uniform weights and zero biases."""
    sizes = [n_inputs, *hidden, n_out]
    net = []
    for fan_in, fan_out in zip(sizes[:-1], sizes[1:]):
        limit = np.sqrt(6.0 / (fan_in + fan_out))
        net.append((rng.uniform(-limit, limit, size=(fan_out, fan_in)), np.zeros(fan_out)))
    return net


def basket_rng(seed: int, basket: str) -> np.random.Generator:
    """A random generator seeded by the seed and the basket name."""
    return np.random.default_rng([seed, zlib.crc32(basket.encode("utf-8"))])


# ---------------------------------------------------------------- maths


def forward(net: Net, X: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Logits plus each layer's input and pre-activation, for backprop."""
    inputs, pre = [], []
    a = X
    for i, (W, b) in enumerate(net):
        inputs.append(a)
        z = a @ W.T + b
        pre.append(z)
        a = np.maximum(z, 0.0) if i < len(net) - 1 else z
    return a, inputs, pre


def softmax_xent(logits: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per-row loss and d(loss)/d(logits), computed without overflow."""
    mx = logits.max(axis=1, keepdims=True)
    e = np.exp(logits - mx)
    s = e.sum(axis=1, keepdims=True)
    loss = (mx[:, 0] + np.log(s[:, 0])) - logits[np.arange(len(y)), y]
    p = e / s
    p[np.arange(len(y)), y] -= 1.0
    return loss, p


def gradient_sums(net: Net, X: np.ndarray, y: np.ndarray) -> tuple[list[tuple[np.ndarray, np.ndarray]], float]:
    """Sum over rows of the loss gradient for every weight and bias."""
    logits, inputs, pre = forward(net, X)
    loss, d = softmax_xent(logits, y)
    grads = [None] * len(net)
    for i in range(len(net) - 1, -1, -1):
        W, _ = net[i]
        grads[i] = (d.T @ inputs[i], d.sum(axis=0))
        if i > 0:
            d = (d @ W) * (pre[i - 1] > 0)
    return grads, float(loss.sum())


def zeros_like(net: Net) -> Net:
    """A zero for every weight and bias."""
    return [(np.zeros_like(W), np.zeros_like(b)) for W, b in net]


def adam_step(
    net: Net, grads: Net, m: Net, v: Net, t: int,
    lr: float = LEARNING_RATE, beta1: float = BETA1, beta2: float = BETA2, eps: float = EPSILON,
) -> None:
    """Step ``t`` (from 1) of Adam: changes ``net`` and its running moments in place."""
    for layer in zip(net, grads, m, v):
        for p, g, mm, vv in zip(*layer):
            mm *= beta1
            mm += (1 - beta1) * g
            vv *= beta2
            vv += (1 - beta2) * g * g
            p -= lr * (mm / (1 - beta1**t)) / (np.sqrt(vv / (1 - beta2**t)) + eps)


def fit_in_process(X: np.ndarray, y: np.ndarray, rng: np.random.Generator, steps: int = STEPS, hidden=HIDDEN) -> Net:
    """Train a network as :func:`train` does, on examples that are all at hand."""
    net = glorot_net(rng, X.shape[1], hidden)
    descend(net, X, y, steps)
    return net


def descend(net: Net, X: np.ndarray, y: np.ndarray, steps: int) -> None:
    """Take ``steps`` full-batch Adam steps, changing ``net`` in place."""
    m, v = zeros_like(net), zeros_like(net)
    for t in range(1, steps + 1):
        sums, _ = gradient_sums(net, X, y)
        adam_step(net, [(gW / len(y), gb / len(y)) for gW, gb in sums], m, v, t)


# ---------------------------------------------------------------- Spark jobs


def logits_column(examples: DataFrame, weights: DataFrame, keep: list[str], keys: tuple[str, ...] = ("basket",), slices: DataFrame | None = None) -> DataFrame:
    """``keep`` columns plus ``logits`` for every example that has weights with its ``keys``.

    The examples of a key are dealt into slices of about ``ROWS_PER_SLICE``, and
    each slice meets the key's weights in one task. So the examples are built once,
    however many baskets there are, and no network passes through the driver.

    Examples with a ``slice`` column are scored where they are, neither stored nor
    moved. ``slices`` then lists the slices of each key (a few rows per key).
    """
    ship_package(examples.sparkSession)
    out_schema = T.StructType(
        [examples.schema[c] for c in keep] + [T.StructField("logits", T.ArrayType(T.DoubleType()))]
    )
    if slices is None:
        dealt, counts = deal(examples, list(dict.fromkeys([*keep, *keys, "features"])), keys)
        nets, groups = _for_slices(weights, counts, keys), [*keys, "_slice"]
    else:
        dealt, nets, groups = examples, weights.join(F.broadcast(slices), list(keys)), [*keys, "slice"]

    def score(rows: pa.Table, net_rows: pa.Table) -> pa.Table:
        if rows.num_rows == 0 or net_rows.num_rows == 0:
            return pa.Table.from_pylist([], schema=arrow_schema)
        logits = logits_of(rows.column("features"), net_rows)
        ends = pa.array(np.arange(0, logits.size + 1, N_CLASSES, dtype=np.int32))
        column = pa.ListArray.from_arrays(ends, pa.array(logits.ravel()))
        return pa.table([*(rows.column(c) for c in keep), column], names=[*keep, "logits"])

    arrow_schema = to_arrow_schema(out_schema)
    return dealt.groupBy(*groups).cogroup(nets.groupBy(*groups)).applyInArrow(score, out_schema)


def logits_of(features: pa.ChunkedArray, net_rows: pa.Table) -> np.ndarray:
    """The two class scores of each example under the one network in ``net_rows``."""
    return scores_of(_matrix(features), net_rows) if len(features) else np.empty((0, N_CLASSES))


def scores_of(X: np.ndarray, net_rows: pa.Table) -> np.ndarray:
    """:func:`logits_of` for examples that are the rows of a matrix."""
    if len(X) == 0:
        return np.empty((0, N_CLASSES))
    (net,) = nets_from_arrow(net_rows).values()
    return np.concatenate([forward(net, X[i : i + ROWS_PER_SLICE])[0] for i in range(0, len(X), ROWS_PER_SLICE)])


def predicted_class(logits: str = "logits"):
    """1 when the rise logit is strictly larger, else 0 (ties go to 0)."""
    return F.when(F.col(logits)[1] > F.col(logits)[0], 1).otherwise(0)


def row_loss(logits: str = "logits", label: str = "result"):
    """log(exp(l0) + exp(l1)) - l[label], shifted by the larger logit."""
    l0, l1 = F.col(logits)[0], F.col(logits)[1]
    mx = F.greatest(l0, l1)
    lse = mx + F.log(F.exp(l0 - mx) + F.exp(l1 - mx))
    return lse - F.when(F.col(label) == 1, l1).otherwise(l0)


def mean_loss(examples: DataFrame, weights: DataFrame) -> DataFrame:
    """Per basket with weights: example count and mean cross-entropy."""
    scored = logits_column(examples, weights, ["basket", "result"])
    return scored.groupBy("basket").agg(F.count("*").alias("n"), F.avg(row_loss()).alias("loss"))


_UNIT = ["basket", "layer", "unit"]
_SUMS = pa.schema(
    [("basket", pa.string()), ("layer", pa.int32()), ("unit", pa.int32())]
    + [("g", pa.list_(pa.float64())), ("n", pa.int64()), ("loss", pa.float64())]
)


def deal(examples: DataFrame, columns: Sequence[str] = ("basket", "features", "result"), keys: Sequence[str] = ("basket",)) -> tuple[DataFrame, DataFrame]:
    """Examples in slices of about ``ROWS_PER_SLICE``, and the slices of each key.

    The examples are stored once, below the shared folder, to be counted and then
    read again.
    """
    ensure_rdd_checkpoint_dir(examples.sparkSession)
    stored = examples.select(*columns).checkpoint()
    slices = stored.groupBy(*keys).agg(F.ceil(F.count("*") / ROWS_PER_SLICE).cast("int").alias("slices"), F.max(F.size("features")).alias("width")).checkpoint()
    numbered = stored.withColumn("_row", F.monotonically_increasing_id()).join(F.broadcast(slices), list(keys))
    dealt = numbered.select(*columns, F.pmod("_row", "slices").cast("int").alias("_slice"))
    return dealt.repartition(*keys, "_slice"), slices


def _for_slices(weights: DataFrame, slices: DataFrame, keys: Sequence[str] = ("basket",)) -> DataFrame:
    """A copy of each key's weights for every slice of its examples."""
    numbers = F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("_slice")
    return weights.join(slices, list(keys)).select(*keys, "layer", "unit", "w", "b", numbers)


def _with_bias(weights: DataFrame) -> DataFrame:
    """``p``: a unit's weights followed by its bias."""
    return weights.select(*_UNIT, F.concat("w", F.array("b")).alias("p"))


def _without_bias(units: DataFrame, column: str, w: str = "w", b: str = "b") -> DataFrame:
    """The weights and the bias of ``column`` in columns of their own."""
    return units.withColumn(w, F.slice(column, F.lit(1), F.size(column) - 1)).withColumn(b, F.element_at(column, -1)).drop(column)


def gradients(dealt: DataFrame, slices: DataFrame, weights: DataFrame) -> DataFrame:
    """Per unit of each basket with examples and weights: the gradient of the mean
    loss (``g``, the bias last), the number of examples ``n``, and the mean ``loss``."""
    ship_package(dealt.sparkSession)
    copies = _for_slices(weights, slices)

    def add(rows: pa.Table, net_rows: pa.Table) -> pa.Table:
        if rows.num_rows == 0 or net_rows.num_rows == 0:
            return _SUMS.empty_table()
        ((basket, net),) = nets_from_arrow(net_rows).items()
        grads, loss = gradient_sums(net, _matrix(rows.column("features")), rows.column("result").to_numpy().astype(np.int64))
        full = [np.column_stack([gW, gb]) for gW, gb in grads]
        units = [len(g) for g in full]
        ends = np.cumsum([0, *(g.shape[1] for g in full for _ in g)], dtype=np.int32)
        g = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([g.ravel() for g in full])))
        total = len(g)
        layer = np.repeat(np.arange(len(units), dtype=np.int32), units)
        unit = np.concatenate([np.arange(n, dtype=np.int32) for n in units])
        return pa.table([pa.array([basket] * total), pa.array(layer), pa.array(unit), g, pa.array(np.full(total, rows.num_rows)), pa.array(np.full(total, loss))], schema=_SUMS)

    keys = ["basket", "_slice"]
    parts = dealt.groupBy(*keys).cogroup(copies.groupBy(*keys)).applyInArrow(add, "basket string, layer int, unit int, g array<double>, n bigint, loss double")
    summed = parts.groupBy(*_UNIT).agg(_sum_arrays("g").alias("g"), F.sum("n").alias("n"), F.sum("loss").alias("loss"))
    return summed.select(*_UNIT, F.transform("g", lambda v: v / F.col("n")).alias("g"), "n", (F.col("loss") / F.col("n")).alias("loss"))


def _matrix(features: pa.ChunkedArray) -> np.ndarray:
    features = features.combine_chunks()
    return features.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(features), -1)


def _sum_arrays(col: str):
    lst = F.collect_list(col)
    return F.aggregate(F.slice(lst, 2, F.greatest(F.size(lst) - 1, F.lit(0))), lst[0], lambda a, x: F.zip_with(a, x, lambda p, q: p + q))


def loss_gradient(examples: DataFrame, weights: DataFrame) -> DataFrame:
    """Exact gradient of each basket's mean cross-entropy at ``weights``."""
    return _without_bias(gradients(*deal(examples), weights), "g", "gw", "gb").select(*_UNIT, "gw", "gb")


def _adam_over_slices(dealt: DataFrame, slices: DataFrame, weights: DataFrame, steps: int) -> DataFrame:
    """:func:`adam` for baskets whose examples lie in several tasks.

    Weights and moments are one table, which each step replaces. It is written
    below the shared folder, so a lost executor repeats one step at most.
    """
    ship_package(dealt.sparkSession)
    zeros = F.transform("p", lambda _: F.lit(0.0))
    state = _with_bias(weights).select("*", zeros.alias("m"), zeros.alias("v"))

    def update(t: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                p, m, v, g = (batch.column(c).flatten().to_numpy(zero_copy_only=False).copy() for c in ("p", "m", "v", "g"))
                adam_step([(p,)], [(g,)], [(m,)], [(v,)], t)
                ends = pa.array(np.cumsum([0, *batch.column("p").value_lengths().to_pylist()], dtype=np.int32))
                changed = [pa.ListArray.from_arrays(ends, pa.array(values)) for values in (p, m, v)]
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in _UNIT), *changed], names=[*_UNIT, "p", "m", "v"])

        return run

    data = dealt.persist()
    try:
        for t in range(1, steps + 1):
            found = gradients(data, slices, _without_bias(state.drop("m", "v"), "p")).select(*_UNIT, "g")
            state = state.hint("merge").join(found, _UNIT).mapInArrow(update(t), state.schema).checkpoint()
    finally:
        data.unpersist()
    return _without_bias(state.drop("m", "v"), "p").select(*WEIGHT_SCHEMA.names)


def adam(dealt: DataFrame, slices: DataFrame, weights: DataFrame, steps: int = STEPS) -> DataFrame:
    """Full-batch Adam from ``weights``, for every basket with weights and examples.

    A basket whose examples are one slice takes all its steps in the task that
    holds them. Only larger ones exchange gradients and weights after each step.
    """
    ship_package(dealt.sparkSession)
    small, large = (F.broadcast(slices.where(size)) for size in ("slices = 1", "slices > 1"))
    of = lambda df, some: df.join(some.select("basket"), "basket", "left_semi")
    schema = to_arrow_schema(WEIGHT_SCHEMA)

    def fit(rows: pa.Table, net_rows: pa.Table) -> pa.Table:
        if rows.num_rows == 0 or net_rows.num_rows == 0:
            return schema.empty_table()
        ((basket, net),) = nets_from_arrow(net_rows).items()
        descend(net, _matrix(rows.column("features")), rows.column("result").to_numpy().astype(np.int64), steps)
        return _weights_table({basket: net})

    trained = of(dealt, small).groupBy("basket").cogroup(of(weights, small).groupBy("basket")).applyInArrow(fit, WEIGHT_SCHEMA).checkpoint()
    if slices.where("slices > 1").isEmpty():
        return trained
    return trained.unionByName(_adam_over_slices(of(dealt, large), slices, of(weights, large), steps))


def adam_steps(examples: DataFrame, weights: DataFrame, steps: int = STEPS) -> DataFrame:
    """The weights after ``steps`` of Adam, with each basket's mean loss at them."""
    dealt, slices = deal(examples)
    final = adam(dealt, slices, weights, steps)
    return final.join(gradients(dealt, slices, final).select(*_UNIT, "loss"), _UNIT)


def seeded_weights(widths: DataFrame, seed: int, hidden=HIDDEN) -> DataFrame:
    """Glorot-uniform weights for every ``basket`` and its input ``width``."""
    ship_package(widths.sparkSession)

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for basket, width in zip(*(c.to_pylist() for c in batch.columns)):
                yield from _weights_table({basket: glorot_net(basket_rng(seed, basket), width, hidden)}).to_batches()

    return widths.select("basket", "width").mapInArrow(draw, WEIGHT_SCHEMA)


def train(examples: DataFrame, seed: int = 7, steps: int = STEPS, hidden=HIDDEN) -> DataFrame:
    """Weights of one network per basket in ``examples``, trained from seeded
    Glorot-uniform ones. Without examples there are none."""
    dealt, slices = deal(examples)
    start = seeded_weights(slices, seed, hidden)
    return start if slices.isEmpty() else adam(dealt, slices, start, steps)
