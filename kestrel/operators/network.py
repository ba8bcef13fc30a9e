"""Feed-forward classifiers trained data-parallel on Spark.

Training follows federated averaging (McMahan et al., 2017): every epoch the
current weights are broadcast, each partition runs mini-batch updates over its
own rows with NumPy, and the partitions' weights (and optimiser state) are
averaged, weighted by row count.  The averaging is itself a Spark aggregation:
each partition emits its parameters in fixed-size chunks and a grouped sum per
chunk combines them, so only one model's worth of numbers reaches the driver.

With a single partition, which ``prepare`` makes unless told otherwise, the
procedure is plain sequential mini-batch training on a bounded number of rows.

Inputs are a label column and either a dense ``array<double|float>`` feature
column or a sparse pair of ``indices``/``values`` arrays of a known width.
"""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.session import ship_package

# Default learning rate per optimiser, the customary values for each method.
DEFAULT_RATES = {"sgd": 0.01, "adam": 0.001, "rmsprop": 0.001, "adagrad": 0.01, "adadelta": 1.0}
CHUNK = 1 << 16


@dataclass
class NetworkSpec:
    inputs: int
    hidden: list[int]
    outputs: int
    activation: str = "relu"
    output: str = "softmax"
    dropout: list[float] = field(default_factory=list)
    optimizer: str = "sgd"
    learning_rate: float | None = None
    epochs: int = 5
    batch_size: int = 32
    clip_norm: float | None = None
    max_norm: dict = field(default_factory=dict)
    init: str = "glorot_uniform"
    seed: int = 42
    precision: str = "float64"

    def rate(self) -> float:
        return self.learning_rate if self.learning_rate is not None else DEFAULT_RATES[self.optimizer]

    def sizes(self) -> list[int]:
        return [self.inputs, *self.hidden, self.outputs]

    def to_json(self) -> str:
        d = asdict(self)
        d["max_norm"] = {str(k): v for k, v in self.max_norm.items()}
        return json.dumps(d, sort_keys=True)

    @staticmethod
    def from_json(text: str) -> "NetworkSpec":
        d = json.loads(text)
        d["max_norm"] = {int(k): v for k, v in d.get("max_norm", {}).items()}
        return NetworkSpec(**d)


# ---------------------------------------------------------------- NumPy core

def init_params(spec: NetworkSpec) -> list[np.ndarray]:
    rng = np.random.default_rng(spec.seed)
    params = []
    sizes = spec.sizes()
    for fan_in, fan_out in zip(sizes[:-1], sizes[1:]):
        if spec.init == "glorot_normal":
            sd = math.sqrt(2.0 / (fan_in + fan_out))
            w = rng.standard_normal((fan_in, fan_out))
            while np.any(np.abs(w) > 2):
                bad = np.abs(w) > 2
                w[bad] = rng.standard_normal(int(bad.sum()))
            w = w * sd
        else:
            limit = math.sqrt(6.0 / (fan_in + fan_out))
            w = rng.uniform(-limit, limit, (fan_in, fan_out))
        params += [w.astype(spec.precision), np.zeros(fan_out, dtype=spec.precision)]
    return params


def _act(name, z):
    if name == "relu":
        return np.maximum(z, 0.0)
    if name == "sigmoid":
        return 1.0 / (1.0 + np.exp(-np.clip(z, -60, 60)))
    if name == "tanh":
        return np.tanh(z)
    if name == "linear":
        return z
    raise ValueError(name)


def _act_grad(name, z, a):
    if name == "relu":
        return (z > 0).astype(z.dtype)
    if name == "sigmoid":
        return a * (1 - a)
    if name == "tanh":
        return 1 - a * a
    return np.ones_like(z)


def forward(spec: NetworkSpec, params, x, rng=None):
    """Output probabilities; with ``rng`` dropout is applied and the cache for backprop returned."""
    h = x
    cache = []
    n_hidden = len(spec.hidden)
    for l in range(n_hidden):
        w, b = params[2 * l], params[2 * l + 1]
        z = h @ w + b
        a = _act(spec.activation, z)
        mask = None
        p = spec.dropout[l] if l < len(spec.dropout) else 0.0
        if rng is not None and p > 0:
            mask = ((rng.random(a.shape) >= p) / (1.0 - p)).astype(a.dtype)
            a = a * mask
        cache.append((h, z, a, mask))
        h = a
    w, b = params[-2], params[-1]
    z = h @ w + b
    if spec.output == "softmax":
        z = z - z.max(axis=1, keepdims=True)
        e = np.exp(z)
        out = e / e.sum(axis=1, keepdims=True)
    else:
        out = 1.0 / (1.0 + np.exp(-np.clip(z, -60, 60)))
    return out, cache, h


def _targets(spec: NetworkSpec, y: np.ndarray, dtype) -> np.ndarray:
    if spec.output == "softmax":
        t = np.zeros((len(y), spec.outputs), dtype=dtype)
        t[np.arange(len(y)), y.astype(int)] = 1.0
        return t
    return y.reshape(-1, 1).astype(dtype)


def loss_and_hits(spec: NetworkSpec, probs: np.ndarray, y: np.ndarray) -> tuple[float, int]:
    """Summed cross-entropy (probabilities clipped at 1e-7) and number of correct predictions."""
    eps = 1e-7
    if spec.output == "softmax":
        p = np.clip(probs[np.arange(len(y)), y.astype(int)], eps, 1.0)
        return float(-np.log(p).sum()), int((probs.argmax(axis=1) == y).sum())
    p = np.clip(probs[:, 0], eps, 1 - eps)
    return float(-(y * np.log(p) + (1 - y) * np.log(1 - p)).sum()), int(((p >= 0.5).astype(int) == y).sum())


def layer_errors(spec: NetworkSpec, params, x, y, rng):
    """``(layer, inputs, errors)`` from the last layer to the first, for one mini-batch.

    A layer's weights are not read again once it is returned, so they may be
    changed at once.
    """
    probs, cache, h = forward(spec, params, x, rng)
    dz = (probs - _targets(spec, y, probs.dtype)) / len(y)
    for l in range(len(spec.hidden), -1, -1):
        dh = dz @ params[2 * l].T if l else None
        yield l, h, dz
        if l:
            h, z, a, mask = cache[l - 1]
            if mask is not None:
                dh = dh * mask
                a = a / np.where(mask > 0, mask, 1.0)
            dz = dh * _act_grad(spec.activation, z, a)


def gradients(spec: NetworkSpec, params, x, y, rng):
    grads = [None] * len(params)
    for l, h, dz in layer_errors(spec, params, x, y, rng):
        grads[2 * l] = h.T @ dz
        grads[2 * l + 1] = dz.sum(axis=0)
    return grads


#: Weights that ``descend`` changes at a time; they stay in the processor's cache.
BLOCK = 1 << 17


def descend(spec: NetworkSpec, params, x, y, rng) -> None:
    """One step of plain gradient descent, without whole gradients in memory.

    The same step as ``apply_update`` of ``gradients``.  Large layers are
    bound by memory, so each block of weights is read and written once.
    """
    for l, h, dz in layer_errors(spec, params, x, y, rng):
        w, step = params[2 * l], dz * spec.rate()
        rows = max(1, BLOCK // w.shape[1])
        for start in range(0, len(w), rows):
            w[start:start + rows] -= h[:, start:start + rows].T @ step
        params[2 * l + 1] -= step.sum(axis=0)
        if l in spec.max_norm:
            cap_norms(w, spec.max_norm[l])


def cap_norms(w: np.ndarray, cap: float, eps: float = 1e-7) -> None:
    """Scale the incoming weights of each unit down to a norm of at most ``cap``."""
    norms = np.sqrt(np.einsum("ij,ij->j", w, w))
    w *= np.clip(norms, 0, cap) / (norms + eps)


def init_state(spec: NetworkSpec, params) -> list[np.ndarray]:
    """Optimiser state, laid out as arrays shaped like the parameters."""
    k = {"sgd": 0, "adam": 2, "rmsprop": 1, "adagrad": 1, "adadelta": 2}[spec.optimizer]
    state = []
    for _ in range(k):
        if spec.optimizer == "adagrad":
            state += [np.full_like(p, 0.1) for p in params]
        else:
            state += [np.zeros_like(p) for p in params]
    return state


def apply_update(spec: NetworkSpec, params, state, grads, step: int) -> None:
    lr = spec.rate()
    eps = 1e-7
    if spec.clip_norm:
        norm = math.sqrt(sum(float((g * g).sum()) for g in grads))
        if norm > spec.clip_norm:
            grads = [g * (spec.clip_norm / norm) for g in grads]
    n = len(params)
    for i, g in enumerate(grads):
        if spec.optimizer == "sgd":
            params[i] -= lr * g
        elif spec.optimizer == "adam":
            m, v = state[i], state[n + i]
            m *= 0.9
            m += 0.1 * g
            v *= 0.999
            v += 0.001 * g * g
            lr_t = lr * math.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
            params[i] -= lr_t * m / (np.sqrt(v) + eps)
        elif spec.optimizer == "rmsprop":
            a = state[i]
            a *= 0.9
            a += 0.1 * g * g
            params[i] -= lr * g / (np.sqrt(a) + eps)
        elif spec.optimizer == "adagrad":
            a = state[i]
            a += g * g
            params[i] -= lr * g / (np.sqrt(a) + eps)
        elif spec.optimizer == "adadelta":
            a, d = state[i], state[n + i]
            a *= 0.95
            a += 0.05 * g * g
            upd = g * np.sqrt(d + eps) / np.sqrt(a + eps)
            params[i] -= lr * upd
            d *= 0.95
            d += 0.05 * upd * upd
    for layer, cap in spec.max_norm.items():
        cap_norms(params[2 * layer], cap)


def _flatten(arrays) -> np.ndarray:
    return np.concatenate([a.ravel() for a in arrays]) if arrays else np.zeros(0)


def _unflatten(flat: np.ndarray, like) -> list[np.ndarray]:
    out, pos = [], 0
    for a in like:
        out.append(flat[pos:pos + a.size].reshape(a.shape).copy())
        pos += a.size
    return out


# ---------------------------------------------------------- Spark plumbing

def _matrix(pdf: pd.DataFrame, width: int, sparse: bool, dtype="float64") -> np.ndarray:
    x = np.zeros((len(pdf), width), dtype=dtype)
    if len(pdf) == 0:
        return x
    if not sparse:
        return np.stack([np.asarray(v, dtype=dtype) for v in pdf["features"]])
    filled = pdf[pdf["indices"].notna()]
    if len(filled):
        rows = np.repeat(np.flatnonzero(pdf["indices"].notna()), filled["indices"].map(len))
        x[rows, np.concatenate(filled["indices"].to_numpy()).astype(int)] = np.concatenate(filled["values"].to_numpy())
    return x


#: Rows that are scored at a time, so that memory doesn't grow with Arrow's batches times the units of a layer.
SCORED_ROWS = 512


def _blocks(batches):
    for pdf in batches:
        for start in range(0, len(pdf), SCORED_ROWS):
            yield pdf.iloc[start:start + SCORED_ROWS]


#: Labelled rows that a network is fitted on, unless its job sets another bound.
TRAIN_ROWS = 20_000
#: Rows that one task evaluates: about a second's work, so that all cores share the measures of an epoch.
EVALUATION_ROWS = 1 << 13


def prepare(df: DataFrame, label: str | None, sparse: bool, max_rows: int = TRAIN_ROWS, seed: int = 42,
            partitions: int = 1) -> DataFrame:
    """At most ``max_rows`` training rows, chosen and ordered by a seeded hash of their content.

    They form one partition, which trains in sequential mini-batches whatever
    the size of the table or the cluster.  The result is checkpointed.
    """
    cols = _training_columns(df, label, sparse)
    placed = cols.withColumn("_h", F.xxhash64(*cols.columns, F.lit(seed))).orderBy("_h").limit(max_rows)
    spread = placed.repartition(partitions, "_h").sortWithinPartitions("_h")
    return spread.drop("_h").checkpoint(eager=True)


def prepare_evaluation(df: DataFrame, label: str | None, sparse: bool) -> DataFrame:
    """All rows of ``df`` for evaluation, spread over as many tasks as they need; checkpointed."""
    cols = _training_columns(df, label, sparse)
    return cols.repartition(max(1, math.ceil(cols.count() / EVALUATION_ROWS))).checkpoint(eager=True)


def _training_columns(df: DataFrame, label: str | None, sparse: bool) -> DataFrame:
    data = df.select(*(["indices", "values"] if sparse else ["features"]), *([label] if label else []))
    return data.withColumnRenamed(label, "label") if label else data


def train(spark: SparkSession, data: DataFrame, spec: NetworkSpec, sparse: bool = False,
          valid: DataFrame | None = None, history: bool = False, measured: DataFrame | None = None,
          epochs_per_round: int = 1):
    """Train on prepared ``data`` (see ``prepare``); returns ``(params, history_rows)``.

    Each communication round broadcasts the weights, runs local epochs in
    every partition and averages the results.  Partitions synchronise after
    every ``epochs_per_round`` epochs; a single partition runs all epochs in one
    round, which is exactly sequential mini-batch training.  With ``history`` the rounds are
    one epoch long and ``history_rows`` holds per-epoch mean loss and
    accuracy on ``measured`` (``data`` if not given) and ``valid``.
    """
    ship_package(spark)
    params = init_params(spec)
    state = init_state(spec, params)
    shapes = [p.shape for p in params]
    state_shapes = [s.shape for s in state]
    spec_json, precision = spec.to_json(), spec.precision
    n_params = sum(int(np.prod(s)) for s in shapes)
    n_parts = data.rdd.getNumPartitions()
    single = n_parts == 1
    buckets = math.isqrt(n_parts - 1) + 1 if n_parts > 16 else 1
    # One partition: averaging is the identity, so all epochs run in one task and
    # per-epoch metrics are measured there (the validation rows ride along, flagged).
    in_task_history = history and single and measured is None and (valid is None or valid.rdd.getNumPartitions() == 1)
    per_round = spec.epochs if (single and (not history or in_task_history)) else 1 if history else epochs_per_round
    source = data
    if in_task_history and valid is not None:
        source = (data.withColumn("_valid", F.lit(False))
                  .unionByName(valid.withColumn("_valid", F.lit(True))).coalesce(1))
    rows = []
    step_base = 0
    epoch = 0
    while epoch < spec.epochs:
        local_epochs = min(per_round, spec.epochs - epoch)
        bc = spark.sparkContext.broadcast((_flatten(params), _flatten(state), step_base))

        def local_round(batches, _first=epoch, _count=local_epochs):
            from pyspark import TaskContext
            sp = NetworkSpec.from_json(spec_json)
            flat_p, flat_s, base = bc.value
            ps = _unflatten(flat_p, [np.empty(s) for s in shapes])
            st = _unflatten(flat_s, [np.empty(s) for s in state_shapes])
            pid = TaskContext.get().partitionId()
            pdf = pd.concat(batches, ignore_index=True) if batches else None
            if pdf is None or len(pdf) == 0:
                return
            held = None
            if "_valid" in pdf.columns:
                held = pdf[pdf["_valid"]].reset_index(drop=True)
                pdf = pdf[~pdf["_valid"]].reset_index(drop=True)
            x = _matrix(pdf, sp.inputs, sparse, sp.precision)
            y = pdf["label"].to_numpy()
            plain = sp.optimizer == "sgd" and not sp.clip_norm
            step = base
            for e in range(_first, _first + _count):
                rng = np.random.default_rng([sp.seed, e, pid])
                order = rng.permutation(len(y))
                for start in range(0, len(y), sp.batch_size):
                    sel = order[start:start + sp.batch_size]
                    step += 1
                    if plain:
                        descend(sp, ps, x[sel], y[sel], rng)
                    else:
                        apply_update(sp, ps, st, gradients(sp, ps, x[sel], y[sel], rng), step)
                if in_task_history:
                    metrics = [np.nan] * 4
                    for k, rows in enumerate([pdf, held]):
                        if rows is not None and len(rows):
                            metrics[2 * k:2 * k + 2] = (sum(m) / len(rows) for m in zip(*_measures(sp, ps, [rows], sparse)))
                    yield pd.DataFrame({"chunk": [-(e + 1)], "bucket": [0], "n": [1],
                                        "data": [np.asarray(metrics, dtype=np.float64).tobytes()]})
            flat = np.concatenate([_flatten(ps), _flatten(st), [step - base]], dtype=sp.precision)
            for c in range(0, len(flat), CHUNK):
                yield pd.DataFrame({"chunk": [c // CHUNK], "bucket": [pid % buckets], "n": [len(y)],
                                    "data": [flat[c:c + CHUNK].tobytes()]})

        part_schema = "chunk int, bucket int, n long, data binary"
        pieces = source.mapInPandas(lambda it: local_round(list(it)), part_schema)

        def combine(pdf: pd.DataFrame) -> pd.DataFrame:
            if len(pdf) == 1:
                return pdf
            mean = sum(np.frombuffer(b, dtype=precision) * float(n) for b, n in zip(pdf["data"], pdf["n"])) / float(pdf["n"].sum())
            return pd.DataFrame({"chunk": [int(pdf["chunk"].iloc[0])], "bucket": [0], "n": [int(pdf["n"].sum())],
                                 "data": [mean.astype(precision).tobytes()]})

        # Many partitions are first combined in sqrt(P) buckets per chunk,
        # so no group ever holds more than about sqrt(P) chunks.
        if buckets > 1:
            pieces = pieces.groupBy("chunk", "bucket").applyInPandas(combine, part_schema)
        summed = sorted(pieces.groupBy("chunk").applyInPandas(combine, part_schema).toLocalIterator(),
                        key=lambda r: r["chunk"])
        for r in summed:
            if r["chunk"] < 0:
                m = np.frombuffer(r["data"], dtype=np.float64)
                row = {"epoch": -r["chunk"], "loss": float(m[0]), "accuracy": float(m[1])}
                if valid is not None:
                    row["val_loss"], row["val_accuracy"] = (None if np.isnan(m[2]) else float(m[2]),
                                                            None if np.isnan(m[3]) else float(m[3]))
                rows.append(row)
        summed = [r for r in summed if r["chunk"] >= 0]
        flat = np.concatenate([np.frombuffer(r["data"], dtype=precision) for r in summed])
        del summed
        params = _unflatten(flat[:n_params], params)
        state = _unflatten(flat[n_params:-1], state) if state else state
        step_base += int(round(flat[-1]))
        bc.destroy()
        epoch += local_epochs
        if history and not in_task_history:
            row = {"epoch": epoch}
            row["loss"], row["accuracy"] = evaluate(spark, data if measured is None else measured, spec, params, sparse)
            if valid is not None:
                row["val_loss"], row["val_accuracy"] = evaluate(spark, valid, spec, params, sparse)
            rows.append(row)
    return params, sorted(rows, key=lambda r: r["epoch"])


def _measures(spec: NetworkSpec, params, batches, sparse: bool):
    """Summed cross-entropy and correct predictions of each block of labelled rows."""
    for pdf in _blocks(batches):
        probs, _, _ = forward(spec, params, _matrix(pdf, spec.inputs, sparse, params[0].dtype))
        yield loss_and_hits(spec, probs, pdf["label"].to_numpy())


def evaluate(spark: SparkSession, data: DataFrame, spec: NetworkSpec, params, sparse: bool):
    """Mean cross-entropy and accuracy of ``params`` over a labelled table."""
    ship_package(spark)
    bc = spark.sparkContext.broadcast(_flatten(params))
    shapes = [p.shape for p in params]
    spec_json = spec.to_json()

    def score(batches):
        sp = NetworkSpec.from_json(spec_json)
        ps = _unflatten(bc.value, [np.empty(s) for s in shapes])
        for pdf in batches:
            if len(pdf):
                loss, hits = map(sum, zip(*_measures(sp, ps, [pdf], sparse)))
                yield pd.DataFrame({"loss": [loss], "hits": [hits], "n": [len(pdf)]})

    agg = data.mapInPandas(score, "loss double, hits long, n long").agg(
        F.sum("loss").alias("loss"), F.sum("hits").alias("hits"), F.sum("n").alias("n")).first()
    bc.destroy()
    if not agg["n"]:
        return None, None
    return agg["loss"] / agg["n"], agg["hits"] / agg["n"]


def _scored(spark: SparkSession, df: DataFrame, spec: NetworkSpec, params, keys: list[str], sparse: bool, columns, of) -> DataFrame:
    """``keys`` and ``columns`` of every row; ``of(rows, probabilities)`` gives the columns' values for a block of rows.

    Weights travel once per executor as a broadcast variable.
    """
    ship_package(spark)
    bc = spark.sparkContext.broadcast(_flatten(params))
    shapes = [p.shape for p in params]
    spec_json = spec.to_json()

    def score(batches):
        sp = NetworkSpec.from_json(spec_json)
        ps = _unflatten(bc.value, [np.empty(s) for s in shapes])
        for pdf in _blocks(batches):
            probs, _, _ = forward(sp, ps, _matrix(pdf, sp.inputs, sparse, ps[0].dtype))
            yield pdf[keys].assign(**of(pdf, probs))

    read = df.select(*keys, *(["indices", "values"] if sparse else ["features"]))
    return read.mapInPandas(score, T.StructType([*[read.schema[k] for k in keys], *columns]))


def predict(spark: SparkSession, df: DataFrame, spec: NetworkSpec, params, keys: list[str],
            sparse: bool = False) -> DataFrame:
    """Class probabilities for every row of ``df``; returns ``(keys..., probabilities)``."""
    columns = [T.StructField("probabilities", T.ArrayType(T.DoubleType()))]
    return _scored(spark, df, spec, params, keys, sparse, columns, lambda _, probs: {"probabilities": list(probs)})


def predict_class(spark: SparkSession, df: DataFrame, spec: NetworkSpec, params, keys: list[str], index: str,
                  sparse: bool = False, label: str | None = None) -> DataFrame:
    """The most probable class of every row, the lowest of equal ones: ``(keys..., index, probability)``.

    With ``label``, one of ``keys``, ``label_probability`` is that of the row's
    own class, null if it has none.  Rows leave Python without the other
    classes' probabilities, of which there may be thousands.
    """
    columns = [T.StructField(index, T.IntegerType()), T.StructField("probability", T.DoubleType())]
    if label:
        columns.append(T.StructField("label_probability", T.DoubleType()))

    def best(pdf, probs):
        found = {index: probs.argmax(axis=1), "probability": probs.max(axis=1)}
        if label:
            known = pdf[label].notna().to_numpy()
            own = np.full(len(pdf), np.nan)
            own[known] = probs[known, pdf[label].to_numpy()[known].astype(int)]
            found["label_probability"] = own
        return found

    return _scored(spark, df, spec, params, keys, sparse, columns, best)


def save_network(spark: SparkSession, path: str, spec: NetworkSpec, params, extra: dict | None = None) -> None:
    """Weights as Parquet (tensors cut into chunks of rows) and settings as JSON under ``path``."""
    def rows():
        for i, p in enumerate(params):
            flat = p.astype(np.float64).ravel()
            for c in range(0, max(len(flat), 1), CHUNK):
                yield (i, c // CHUNK, json.dumps(list(p.shape)), flat[c:c + CHUNK].tobytes())

    spark.createDataFrame(list(rows()), "tensor int, chunk int, shape string, data binary") \
        .write.parquet(f"{path}/weights")
    meta = {"spec": json.loads(spec.to_json()), **(extra or {})}
    spark.createDataFrame([(json.dumps(meta, sort_keys=True),)], "meta string").coalesce(1) \
        .write.text(f"{path}/settings")


def load_network(spark: SparkSession, path: str):
    """Inverse of ``save_network``: ``(spec, params, extra)``."""
    meta = json.loads(spark.read.text(f"{path}/settings").first()[0])
    spec = NetworkSpec.from_json(json.dumps(meta.pop("spec")))
    rows = sorted(spark.read.parquet(f"{path}/weights").toLocalIterator(), key=lambda r: (r["tensor"], r["chunk"]))
    params = []
    for t in sorted({r["tensor"] for r in rows}):
        part = [r for r in rows if r["tensor"] == t]
        flat = np.concatenate([np.frombuffer(r["data"], dtype=np.float64) for r in part])
        params.append(flat.reshape(json.loads(part[0]["shape"])).copy())
    return spec, params, meta
